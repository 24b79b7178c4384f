"""Restated daily boards, on made-up reviews."""

from datetime import date, datetime

from plateboard.operators.leaderboard import leaderboard
from plateboard.functions.scoring import utc_date
from plateboard.plans.corrections import restate_daily_boards

SCHEMA = "cuisine string, evaluation string, points long, posted_at timestamp"
BEFORE = [
    ("Thai", None, 5, datetime(2026, 5, 1, 12)), (None, None, 4, datetime(2026, 5, 1, 12)),
    ("Thai", None, 5, datetime(2026, 5, 2, 12)), ("Greek", None, 3, datetime(2026, 5, 2, 12)),
]
LATE = [
    ("Greek", None, 9, datetime(2026, 5, 2, 13)), ("Greek", "Negative", 1, datetime(2026, 5, 2, 13)),
    ("", None, 6, datetime(2026, 5, 2, 13)), ("Thai", None, 5, datetime(2026, 5, 3, 12)),
]


def _boards(df):
    return leaderboard(df.withColumn("day", utc_date("posted_at")), "cuisine", ("day",))


def _run(spark, before, late, folder):
    _boards(spark.createDataFrame(before, SCHEMA)).write.parquet(f"{folder}/boards")
    both = spark.createDataFrame(before + late, SCHEMA)
    fixes = restate_daily_boards(both, spark.createDataFrame(late, SCHEMA), f"{folder}/boards", f"{folder}/restated")
    return {tuple(r) for r in fixes.collect()}, {tuple(r) for r in spark.read.parquet(f"{folder}/restated").collect()}, both


def test_only_days_that_had_a_board_are_restated(spark, tmp_path):
    fixes, restated, both = _run(spark, BEFORE, LATE, tmp_path)
    day = date(2026, 5, 2)
    # Five reviews of three cuisines: only Greek has enough, and a third of its reviews is negative.
    assert fixes == {(day, "Thai", 1, None, None, None, None, None), (day, "Greek", 2, None, None, None, None, None)}
    assert restated == {tuple(r) for r in _boards(both).where("day = '2026-05-01'").collect()}


def test_changed_numbers_are_listed_and_null_is_a_cuisine(spark, tmp_path):
    fixes, restated, both = _run(spark, BEFORE, [(None, None, 8, datetime(2026, 5, 1, 23))], tmp_path)
    day = date(2026, 5, 1)
    assert fixes == {(day, None, 2, 1, 2, 0, 12, 6.0), (day, "Thai", 1, None, None, None, None, None)}
    assert restated == {tuple(r) for r in _boards(both).collect()}


def test_nothing_added_changes_nothing(spark, tmp_path):
    fixes, restated, both = _run(spark, BEFORE, [], tmp_path)
    assert fixes == set() and restated == {tuple(r) for r in _boards(both).collect()}
