"""Run one job from the command line.

    python -m foliodex index /data/texts /data/index/texts
    python -m foliodex search /data/index/texts "the der la"
    python -m foliodex words /data/index/texts "the der"
    python -m foliodex list
    python -m foliodex run ranked_search_ascii /data/tables --param q="the der la" --show 20
    spark-submit --conf spark.checkpoint.dir=hdfs:///tmp/foliodex -m foliodex \\
        run build_line_index /data/tables --param out=/data/index/lines

``index`` reads a folder of text files and stores its index, or replaces it;
``search`` and ``words`` answer from the stored index alone.

``--param name=value`` sets a keyword parameter of the job (integers are
converted); ``--save PATH`` writes the result as Parquet to a new folder;
``--show N`` prints the first N rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from foliodex.plans import index_jobs, request_jobs, search_jobs, sketch_jobs, stats_jobs, stored_jobs
from foliodex.session import build_session

MODULES = [index_jobs, search_jobs, stats_jobs, request_jobs, sketch_jobs, stored_jobs]


def jobs() -> dict:
    """Every public job: a function of (spark, sf_dir, ...) defined in a plans module."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "sf_dir"]:
                    found[name] = fn
    return found


def _value(text: str, parameter: inspect.Parameter | None):
    """A parameter's value: a whole number where the job declares one, otherwise the text as typed."""
    return int(text) if parameter and str(parameter.annotation).split(" ")[0] == "int" else text


def _stored(args: argparse.Namespace) -> None:
    """The commands that need no tables, only a folder of texts or a stored index."""
    spark = build_session(args.master)
    if args.command == "index":
        print(stored_jobs.index_text_folder(spark, args.folder, args.index).count(), "postings stored")
    elif args.command == "search":
        stored_jobs.search_index(spark, args.index, args.query).orderBy("rank").show(args.show, truncate=False)
        for row in stored_jobs.missing_from_index(spark, args.index, args.query).collect():  # at most the typed words
            print(f"{row['term']}: not in the index")
    else:
        found = stored_jobs.word_statistics(spark, args.index, args.words)
        found.orderBy("term", "doc_id").show(args.show, truncate=False)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="foliodex", description="Run a foliodex job.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    index = sub.add_parser("index", help="index a folder of text files")
    index.add_argument("folder")
    index.add_argument("index", help="where the index is stored, or stored again")
    search = sub.add_parser("search", help="rank the documents of a stored index for a query")
    search.add_argument("index")
    search.add_argument("query")
    words = sub.add_parser("words", help="counts and percentages of words in a stored index")
    words.add_argument("index")
    words.add_argument("words")
    for command in (index, search, words):
        command.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    for command in (search, words):
        command.add_argument("--show", type=int, default=20, metavar="N", help="print the first N rows")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding the <table>.parquet inputs")
    run.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    run.add_argument("--save", metavar="PATH", help="write the result as Parquet to this new folder")
    run.add_argument("--show", type=int, default=0, metavar="N", help="print the first N rows")
    run.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0

    if args.command != "run":
        _stored(args)
        return 0

    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'python -m foliodex list'")
    declared = inspect.signature(available[args.job]).parameters
    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        params[name] = _value(value, declared.get(name))
    spark = build_session(args.master)
    result = available[args.job](spark, args.tables, **params)
    if args.save:
        result.write.mode("errorifexists").parquet(args.save)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.save and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
