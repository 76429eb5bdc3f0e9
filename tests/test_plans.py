"""Physical plans: built-in expressions only, one scan per search, filters pushed into stored scans."""

from __future__ import annotations

import os
import re

import pytest

from foliodex.operators import search as sx
from foliodex.plans import corpora as cx
from foliodex.plans import index_jobs, search_jobs


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_search_runs_without_python_and_scans_lines_once(spark, folder, capsys):
    plan = plan_text(sx.scores(cx.line_postings(spark, folder), "the der la the"), capsys)
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan
    # the formatted plan lists each scan once in its details, with its location
    assert plan.count("Location: ") == 1
    assert "shelf_lines.parquet" in plan


@pytest.mark.parametrize("job", ["ranked_search_ascii", "ranked_search_letters", "keyword_search", "search_top_k"])
def test_searches_shuffle_no_text(spark, folder, capsys, job):
    def hits_only(postings, *_, **__):
        return postings

    module = pytest.MonkeyPatch()
    with module.context() as patched:  # the postings a search reads, before it ranks them
        for name in ("search", "keyword_search", "top_k"):
            patched.setattr(sx, name, hits_only)
        plan = plan_text(getattr(search_jobs, job)(spark, folder), capsys)
    shuffled = [part.split("\n\n")[0] for part in plan.split(" Exchange\n")[1:]]
    assert shuffled and not any("text" in part or "piece" in part for part in shuffled)


def test_query_words_filter_before_counting(spark, folder, capsys):
    plan = plan_text(sx.scores(cx.line_postings(spark, folder), "the der"), capsys)
    details = plan[plan.index("(1) "):]
    generate = details.index("Generate")
    filtered = details.index("IN (der,the)")
    counted = details.index("partial_count")
    assert generate < filtered < counted


def test_stored_index_lookup_pushes_terms_into_scan(spark, folder, capsys):
    plan = plan_text(index_jobs.persist_file_index(spark, folder), capsys)
    assert "PushedFilters: [In(term, [der,the])]" in plan


def test_copies_are_dropped_by_hash_not_sort(spark, folder, capsys):
    plan = plan_text(cx.line_corpus(spark, folder), capsys)
    assert "SortAggregate" not in plan
    assert "HashAggregate" in plan


def test_index_versions_are_compared_over_more_tasks_than_read_the_texts(spark, folder, capsys):
    plan = plan_text(index_jobs.diff_index_versions(spark, folder), capsys)
    dealt = re.findall(r"hashpartitioning\(path#\d+, (\d+)\), REPARTITION_BY_NUM", plan)
    assert dealt and all(int(n) >= 2 * index_jobs.TEXT_TASKS for n in dealt)
