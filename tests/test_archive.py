"""Archive jobs against their SQL statements, and the rules on hand-made reviews."""

import pytest

from plateboard.operators.labels import label_variants
from plateboard.operators.leaderboard import leaderboard
from plateboard.operators.summary import EXACT, FLOOR, key_summary
from plateboard.plans import archive, archive_sql
from tests.sqlcheck import assert_same

CASES = [
    (archive.project_reviews, archive_sql.PROJECT_REVIEWS),
    (archive.signed_scores, archive_sql.SIGNED_SCORES),
    (archive.key_summary, archive_sql.KEY_SUMMARY),
    (archive.total_reviews, archive_sql.TOTAL_REVIEWS),
    (archive.distinct_keys, archive_sql.DISTINCT_KEYS),
    (archive.mean_reviews_per_key, archive_sql.MEAN_REVIEWS_PER_KEY),
    (archive.attach_threshold_job, archive_sql.ATTACH_THRESHOLD),
    (archive.negative_percentage, archive_sql.NEGATIVE_PERCENTAGE),
    (archive.average_points, archive_sql.AVERAGE_POINTS),
    (archive.inverse_review_share, archive_sql.INVERSE_REVIEW_SHARE),
    (archive.rounded_negative_percentage, archive_sql.ROUNDED_NEGATIVE_PERCENTAGE),
    (archive.filter_support, archive_sql.FILTER_SUPPORT),
    (archive.filter_negative_share, archive_sql.FILTER_NEGATIVE_SHARE),
    (archive.qualified_keys, archive_sql.QUALIFIED_KEYS),
    (archive.sort_by_volume, archive_sql.SORT_BY_VOLUME),
    (archive.sort_by_score, archive_sql.SORT_BY_SCORE),
    (archive.top_k, archive_sql.TOP_K),
    (archive.leaderboard, archive_sql.LEADERBOARD),
    (archive.leaderboard_floor_threshold, archive_sql.LEADERBOARD_FLOOR_THRESHOLD),
    (archive.limit_sweep_leaderboard, archive_sql.LIMIT_SWEEP_LEADERBOARD),
    (archive.restaurant_leaderboard, archive_sql.RESTAURANT_LEADERBOARD),
    (archive.daily_leaderboard, archive_sql.DAILY_LEADERBOARD),
    (archive.weekly_sliding_leaderboard, archive_sql.WEEKLY_SLIDING_LEADERBOARD),
    (archive.leaderboard_export, archive_sql.LEADERBOARD_EXPORT),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_archive_job_matches_sql(spark, tables_mid, job, sql):
    assert_same(job(spark, tables_mid), tables_mid, sql)




def test_approximate_counts_within_five_percent(spark, tables_mid):
    exact = archive.distinct_keys(spark, tables_mid).collect()[0]["keys"]
    est = archive.approx_distinct_keys(spark, tables_mid).collect()[0]["keys_estimate"]
    assert abs(est - exact) <= 0.05 * exact
    thr = archive.mean_reviews_per_key(spark, tables_mid).collect()[0]["threshold"]
    row = archive.approx_mean_reviews_per_key(spark, tables_mid).collect()[0]
    assert row["total_reviews"] == archive.total_reviews(spark, tables_mid).collect()[0]["total_reviews"]
    assert abs(row["threshold_estimate"] - thr) <= 0.05 * thr


def _reviews(spark, rows):
    """rows: (cuisine, evaluation, points, repeat)."""
    flat = [(c, e, p) for c, e, p, n in rows for _ in range(n)]
    return spark.createDataFrame(flat, "cuisine string, evaluation string, points bigint")


# Boundary reviews made up for the test: exact 10 % negative, null and lower-case labels,
# a key that differs only by a trailing space, and a null key.
BOUNDARY = [
    ("A", "Positive", 5, 19),
    ("A", "Negative", 15, 1),
    ("B", "Positive", 9, 18),
    ("B", "Negative", 1, 2),
    ("C", None, 6, 5),
    ("C", "negative", 6, 5),
    ("A ", "Positive", 50, 1),
    (None, "Positive", 30, 1),
]


def _board(df):
    return [(r["cuisine"], r["reviews"], r["neg_reviews"], r["net_points"], r["avg_points"]) for r in df.orderBy("rank").collect()]


def test_boundaries_exact_threshold(spark):
    r = _reviews(spark, BOUNDARY)
    assert _board(leaderboard(r, threshold=EXACT, limit_pct=10)) == [("A", 20, 1, 80, 4.0)]


def test_boundaries_floor_threshold(spark):
    r = _reviews(spark, BOUNDARY)
    assert _board(leaderboard(r, threshold=FLOOR, limit_pct=10)) == [("C", 10, 0, 60, 6.0), ("A", 20, 1, 80, 4.0)]


def test_boundaries_higher_limit_and_zero_limit(spark):
    r = _reviews(spark, BOUNDARY)
    assert _board(leaderboard(r, threshold=EXACT, limit_pct=11)) == [("B", 20, 2, 160, 8.0), ("A", 20, 1, 80, 4.0)]
    assert _board(leaderboard(r, threshold=EXACT, limit_pct=0)) == []


def test_summary_keeps_keys_as_is(spark):
    r = _reviews(spark, BOUNDARY)
    keys = {row["cuisine"] for row in key_summary(r).collect()}
    assert keys == {"A", "B", "C", "A ", None}


def test_divide_before_multiply(spark):
    r = _reviews(spark, [("X", "Negative", 1, 29), ("X", "Positive", 1, 71)])
    assert [row["cuisine"] for row in leaderboard(r, limit_pct=29).collect()] == ["X"]


def test_ties_and_top_ten(spark):
    r = _reviews(spark, [(f"k{i:02d}", "Positive", 5, 1) for i in range(1, 13)])
    got = leaderboard(r, limit_pct=10).orderBy("rank").collect()
    assert [row["cuisine"] for row in got] == [f"k{i:02d}" for i in range(1, 11)]
    assert [row["rank"] for row in got] == list(range(1, 11))


def test_empty_input_gives_no_rows(spark):
    r = spark.createDataFrame([], "cuisine string, evaluation string, points bigint")
    out = leaderboard(r)
    assert out.collect() == []
    assert out.columns == ["cuisine", "reviews", "neg_reviews", "net_points", "avg_points", "rank"]


def test_sample_summary_passes_the_limit(spark):
    # The summary (70 reviews, 4 negative, 434 net points) with threshold 6 passes at about 5.71 %.
    r = _reviews(spark, [("American ", "Positive", 7, 66), ("American ", "Negative", 7, 4)])
    row = leaderboard(r, limit_pct=10).collect()[0]
    assert (row["cuisine"], row["reviews"], row["neg_reviews"], row["net_points"]) == ("American ", 70, 4, 434)
    assert row["avg_points"] == pytest.approx(6.2)


def test_preview_returns_the_printed_rows(spark, tables_small, capsys):
    shown = archive.result_preview(spark, tables_small).collect()
    full = archive.leaderboard(spark, tables_small).orderBy("rank").collect()
    assert shown == full
    out = capsys.readouterr().out
    for row in shown:
        assert str(row["cuisine"]) in out


def test_export_reads_back_every_qualified_key(spark, tables_mid):
    back = archive.leaderboard_export(spark, tables_mid)
    assert back.count() == archive.sort_by_score(spark, tables_mid).count()


def test_label_variants_fold_case_space_and_unicode_form(spark):
    labels = {"Café": 3, "Cafe\u0301": 2, "\u00a0CAFÉ\t": 3, "Cafe": 5, "Straße": 1, "STRASSE ": 1, "Thai Food": 2, "Thai  Food": 2, "": 1, "\u3000": 2, None: 4, "Ｔhai": 1, "thai": 1}
    rows = spark.createDataFrame([(label,) for label, n in labels.items() for _ in range(n)], "cuisine string")
    got = {tuple(r) for r in label_variants(rows, "cuisine").collect()}
    groups = [("\u00a0CAFÉ\t", "Café", "Cafe\u0301"), ("STRASSE ", "Straße"), ("", "\u3000")]
    assert got == {(label, min(group, key=lambda x: (-labels[x], x)), labels[label]) for group in groups for label in group}
