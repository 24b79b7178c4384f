"""Physical plan checks: no Python in the hot path, pruned scans, one scan of the input, top-k limits."""

import re

import pytest

from plateboard.plans import archive, events, feed


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_no_python_evaluation(spark, tables_small, capsys):
    for job in (archive.leaderboard, feed.batch_top_k, feed.window_leaderboard_backfill, feed.json_ingest):
        plan = _plan(job(spark, tables_small), capsys)
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__


def test_leaderboard_scans_the_archive_once_and_prunes_columns(spark, tables_small, capsys):
    plan = _plan(archive.leaderboard(spark, tables_small), capsys)
    # the summary is read back from its checkpoint; the archive scan happened once, when it was written
    assert "reviews.parquet" not in plan
    summary_plan = _plan(archive.key_summary(spark, tables_small), capsys)
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", summary_plan)
    assert schemas == ["struct<cuisine:string,evaluation:string,points:bigint>"]


@pytest.mark.parametrize("job", [feed.batch_top_k, events.events_batch_leaderboard, events.events_sliding_leaderboard])
def test_top_k_of_a_scope_limits_before_the_shuffle_by_scope(spark, tables_small, job):
    """Only the best rows of each scope may be gathered by scope; the plan is read from the result down."""
    plan = job(spark, tables_small)._jdf.queryExecution().executedPlan().toString()
    final, rest = plan.split("Exchange hashpartitioning(", 1)
    assert "WindowGroupLimit" in final and "WindowGroupLimit" in rest.split("Exchange", 1)[0]
    scope = rest.split(",", 1)[0]
    assert f"Exchange hashpartitioning({scope}, 4)" not in rest.split("BroadcastExchange", 1)[0]


def test_summary_aggregates_before_the_shuffle(spark, tables_small, capsys):
    plan = _plan(archive.key_summary(spark, tables_small), capsys)
    assert "partial_count" in plan and "partial_sum" in plan
