"""The command line lists and runs jobs."""

from __future__ import annotations

import os

from foliodex.__main__ import jobs, main


def test_list_prints_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert out.count("\n") == len(jobs())


def test_run_shows_rows(spark, data_dir, capsys):
    folder = os.path.join(data_dir, "sf0.001")
    assert main(["run", "keyword_search", folder, "--param", "w=the", "--show", "2"]) == 0
    assert "rank" in capsys.readouterr().out


def test_parameters_keep_the_kind_their_job_declares(spark, data_dir, capsys):
    folder = os.path.join(data_dir, "sf0.001")
    assert main(["run", "ranked_search_ascii", folder, "--param", "q=42"]) == 0
    assert main(["run", "search_top_k", folder, "--param", "k=2"]) == 0
    assert capsys.readouterr().out.split()[-1] == "2"
    assert main(["run", "persist_file_index", folder, "--param", "terms=the", "--show", "1"]) == 0
    assert "the" in capsys.readouterr().out
