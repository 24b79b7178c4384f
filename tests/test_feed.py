"""Static feed jobs and events jobs against their SQL statements, and the window rules."""

import pytest
from pyspark.sql import functions as F

from plateboard.operators.leaderboard import rank_summary
from plateboard.operators.summary import FLOOR, key_summary
from plateboard.operators.windows import window_summary
from plateboard.plans import events, events_sql, feed, feed_sql
from tests.sqlcheck import assert_same, bag

CASES = [
    (feed.json_ingest, feed_sql.JSON_INGEST),
    (feed.ingest_error_summary, feed_sql.INGEST_ERROR_SUMMARY),
    (feed.batch_key_summary, feed_sql.BATCH_KEY_SUMMARY),
    (feed.batch_total_reviews, feed_sql.BATCH_TOTAL_REVIEWS),
    (feed.batch_distinct_keys, feed_sql.BATCH_DISTINCT_KEYS),
    (feed.batch_mean_reviews_per_key, feed_sql.BATCH_MEAN_REVIEWS_PER_KEY),
    (feed.batch_totals, feed_sql.BATCH_TOTALS),
    (feed.batch_attach_threshold, feed_sql.BATCH_ATTACH_THRESHOLD),
    (feed.batch_qualified_keys, feed_sql.BATCH_QUALIFIED_KEYS),
    (feed.batch_sort_by_volume, feed_sql.BATCH_SORT_BY_VOLUME),
    (feed.batch_sort_by_score, feed_sql.BATCH_SORT_BY_SCORE),
    (feed.batch_top_k, feed_sql.BATCH_TOP_K),
    (feed.tumbling_window, feed_sql.TUMBLING_WINDOW),
    (feed.sliding_window, feed_sql.SLIDING_WINDOW),
    (feed.window_leaderboard_backfill, feed_sql.WINDOW_LEADERBOARD_BACKFILL),
    (feed.leaderboard_from_lines, feed_sql.LEADERBOARD_FROM_LINES),
    (events.events_leaderboard, events_sql.EVENTS_LEADERBOARD),
    (events.events_batch_leaderboard, events_sql.EVENTS_BATCH_LEADERBOARD),
    (events.events_window_leaderboard, events_sql.EVENTS_WINDOW_LEADERBOARD),
    (events.events_sliding_leaderboard, events_sql.EVENTS_SLIDING_LEADERBOARD),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feed_job_matches_sql(spark, tables_mid, job, sql):
    assert_same(job(spark, tables_mid), tables_mid, sql)


@pytest.mark.parametrize("size,slide", [(2, 3), (3, 1), (1, 1)])
def test_backfill_other_windows(spark, tables_small, size, slide):
    got = feed.window_leaderboard_backfill(spark, tables_small, size, slide)
    assert_same(got, tables_small, feed_sql.window_leaderboard_sql(size, slide))


def test_backfill_one_tick_windows_equal_batch_top_k(spark, tables_small):
    a = feed.window_leaderboard_backfill(spark, tables_small, 1, 1).withColumnRenamed("window_end", "tick")
    b = feed.batch_top_k(spark, tables_small)
    assert bag(a.collect()) == bag(b.collect())


def test_strict_jobs_fail_on_bad_lines(spark, tables_small):
    with pytest.raises(ValueError, match=r"invalid feed line .+:\d+"):
        feed.json_ingest_strict(spark, tables_small)
    with pytest.raises(ValueError, match=r"invalid feed line .+:\d+"):
        feed.leaderboard_from_lines_strict(spark, tables_small)


def _feed_of(spark, folder, lines):
    """A feed with one made-up file that holds ``lines``."""
    rows = [("a.jsonl", i, line) for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "file_name string, line_no long, value string").write.parquet(f"{folder}/review_lines.parquet")
    spark.createDataFrame([("a.jsonl", 0)], "file_name string, tick long").write.parquet(f"{folder}/feed_files.parquet")
    return str(folder)


def test_strict_jobs_equal_the_lenient_ones_on_a_clean_feed(spark, tmp_path):
    clean = _feed_of(spark, tmp_path, ['{"cuisine": "A", "evaluation": "Positive", "points": 5}'] * 3)
    assert feed.json_ingest_strict(spark, clean).count() == 3
    assert bag(feed.json_ingest_strict(spark, clean).collect()) == bag(feed.json_ingest(spark, clean).collect())
    board = feed.leaderboard_from_lines_strict(spark, clean).collect()
    assert len(board) == 1 and bag(board) == bag(feed.leaderboard_from_lines(spark, clean).collect())


def test_an_empty_feed_gives_empty_results(spark, tmp_path):
    empty = _feed_of(spark, tmp_path, [])
    for job in (feed.json_ingest, feed.json_ingest_strict, feed.leaderboard_from_lines, feed.leaderboard_from_lines_strict, feed.batch_top_k):
        assert job(spark, empty).count() == 0, job.__name__


def test_quarantine_and_ingest_partition_the_lines(spark, tables_small):
    bad = feed.ingest_quarantine(spark, tables_small)
    good = feed.json_ingest(spark, tables_small)
    lines = spark.read.parquet(f"{tables_small}/review_lines.parquet")
    assert bad.count() + good.count() == lines.count()
    assert bad.join(good, ["file_name", "line_no"]).count() == 0
    assert bad.where(F.col("reason").isNull()).count() == 0


# Eight made-up batches (batch 2 empty) for the window rules: (batch, cuisine, evaluation, points, repeat).
BATCHES = [
    (0, "A", "Positive", 4, 2),
    (0, "B", "Positive", 9, 1),
    (1, "A", "Negative", 2, 1),
    (1, "B", "Positive", 3, 3),
    (3, "C", "Positive", 7, 2),
    (4, "A", "Positive", 6, 3),
    (5, "B", "Negative", 5, 1),
    (6, "C", "Positive", 1, 2),
    (7, "A", "Positive", 2, 1),
]

EXPECTED = {
    (4, 4): {3: [("B", 4, 0, 18, 4.5)], 7: [("A", 4, 0, 20, 5.0), ("C", 2, 0, 2, 1.0)]},
    (4, 2): {
        1: [("B", 4, 0, 18, 4.5)],
        3: [("B", 4, 0, 18, 4.5)],
        5: [("C", 2, 0, 14, 7.0), ("A", 3, 0, 18, 6.0)],
        7: [("A", 4, 0, 20, 5.0), ("C", 2, 0, 2, 1.0)],
    },
    (2, 2): {
        1: [("B", 4, 0, 18, 4.5)],
        3: [("C", 2, 0, 14, 7.0)],
        5: [("A", 3, 0, 18, 6.0)],
        7: [("A", 1, 0, 2, 2.0), ("C", 2, 0, 2, 1.0)],
    },
    (2, 3): {2: [("B", 3, 0, 9, 3.0)], 5: [("A", 3, 0, 18, 6.0)]},
    (1, 1): {
        0: [("B", 1, 0, 9, 9.0), ("A", 2, 0, 8, 4.0)],
        1: [("B", 3, 0, 9, 3.0)],
        3: [("C", 2, 0, 14, 7.0)],
        4: [("A", 3, 0, 18, 6.0)],
        6: [("C", 2, 0, 2, 1.0)],
        7: [("A", 1, 0, 2, 2.0)],
    },
}


@pytest.mark.parametrize("size,slide", list(EXPECTED))
def test_window_rules_on_hand_made_batches(spark, size, slide):
    flat = [(b, c, e, p) for b, c, e, p, n in BATCHES for _ in range(n)]
    reviews = spark.createDataFrame(flat, "batch bigint, cuisine string, evaluation string, points bigint")
    per_batch = key_summary(reviews, "cuisine", ("batch",))
    last = spark.createDataFrame([(7,)], "last bigint")
    windows = window_summary(per_batch, "batch", size, slide, last)
    ranked = rank_summary(windows, "cuisine", ("window_end",), FLOOR, 10, 10).orderBy("window_end", "rank").collect()
    got = {}
    for r in ranked:
        got.setdefault(r["window_end"], []).append((r["cuisine"], r["reviews"], r["neg_reviews"], r["net_points"], r["avg_points"]))
    assert got == EXPECTED[(size, slide)]


def test_ingest_keeps_its_quarantine_beside_the_reviews(spark, tables_small, tmp_path):
    work = str(tmp_path / "ingest")
    good = feed.json_ingest(spark, tables_small, work)
    kept_bad = spark.read.parquet(f"{work}/parsed").where(F.col("status") == "invalid")
    listed_bad = feed.ingest_quarantine(spark, tables_small)
    assert bag(kept_bad.select("file_name", "line_no", "value", "reason").collect()) == bag(listed_bad.collect())
    lines = spark.read.parquet(f"{tables_small}/review_lines.parquet").count()
    assert good.count() + kept_bad.count() == lines
