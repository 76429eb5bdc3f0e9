"""Reading a folder of files by line and whole, with awkward names and line ends."""

from __future__ import annotations

import os

from foliodex.sources import folders

# Made-up files for this test: odd names, CRLF and lone-CR line ends, an empty
# file, a hidden file, and one name used in two folders.
FILES = {
    "crlf.txt": "one\r\ntwo\r\n",
    "my book.txt": "a b\n\nc",
    "a+b c.txt": "plus\rcr",
    "5%.txt": "pct",
    "été.txt": "Été",
    "empty.txt": "",
    "_hidden.txt": "never read",
    "x/same.txt": "left",
    "y/same.txt": "right",
}


def _write(root: str) -> str:
    for name, text in FILES.items():
        path = os.path.join(root, "shelf", name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(text.encode("utf-8"))
    return os.path.join(root, "shelf")


def test_lines(spark, tmp_path):
    folder = _write(str(tmp_path))
    got = sorted(map(tuple, folders.read_lines(spark, folder).collect()))
    assert got == sorted(
        [
            ("crlf.txt", "one"),
            ("crlf.txt", "two"),
            ("my book.txt", "a b"),
            ("my book.txt", ""),
            ("my book.txt", "c"),
            ("a+b c.txt", "plus"),
            ("a+b c.txt", "cr"),
            ("5%.txt", "pct"),
            ("été.txt", "Été"),
            ("same.txt", "left"),
            ("same.txt", "right"),
        ]
    )


def test_whole_files(spark, tmp_path):
    folder = _write(str(tmp_path))
    got = dict(((d, t) for d, t in folders.read_whole_files(spark, folder).collect() if d != "same.txt"))
    assert got == {
        "crlf.txt": "one\r\ntwo\r\n",
        "my book.txt": "a b\n\nc",
        "a+b c.txt": "plus\rcr",
        "5%.txt": "pct",
        "été.txt": "Été",
    }
    by_path = folders.read_whole_files(spark, folder, id_by="path").collect()
    assert sorted(d.rsplit("/", 2)[-2] for d, _ in by_path if d.endswith("same.txt")) == ["x", "y"]
