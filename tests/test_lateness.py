"""Costs of watermark delays."""

from datetime import datetime, timedelta

from plateboard.plans import lateness, lateness_sql
from tests.sqlcheck import assert_same

SCHEMA = "tick long, posted_at timestamp, cuisine string, evaluation string, points long"
NOON = datetime(2026, 5, 4, 12)


def test_costs_equal_sql(spark, tables_small):
    assert_same(lateness.late_data_cost(spark, tables_small), tables_small, lateness_sql.LATE_DATA_COST)


def test_a_review_is_dropped_once_the_watermark_reaches_the_end_of_its_hour(spark):
    rows = [
        (0, NOON - timedelta(days=9), "Thai", None, 1),  # nothing is late in the first tick
        (0, NOON, "Thai", None, 1),
        (1, NOON - timedelta(minutes=60), None, "Negative", 1),  # its hour ends at noon
        (1, NOON - timedelta(minutes=61), "Thai", None, 1),
        (3, NOON - timedelta(minutes=61), "Thai", None, 1),
    ]
    got = lateness.delay_costs(spark.createDataFrame(rows, SCHEMA), (60, 0, 1))
    # The only review of 11 o'clock is negative, so its board is empty with and without it.
    assert sorted(map(tuple, got.collect())) == [(0, 2, 3, 1), (1, 3, 2, 1), (60, 3, 2, 1)]
    longer = lateness.delay_costs(spark.createDataFrame(rows, SCHEMA), (61,))
    assert list(map(tuple, longer.collect())) == [(61, 5, 0, 0)]


def test_no_reviews_cost_nothing(spark):
    got = lateness.delay_costs(spark.createDataFrame([], SCHEMA), (0, 5))
    assert sorted(map(tuple, got.collect())) == [(0, 0, 0, 0), (5, 0, 0, 0)]
