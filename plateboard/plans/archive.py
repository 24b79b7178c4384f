"""Batch jobs over the typed review archive (table ``reviews``).

Each job reads only the columns it uses (the Parquet scan is pruned to
them) and scans the archive once: where a plan needs the summary twice (for
the threshold and for the rows it filters), both branches ask for the same
partial aggregate and Spark reuses that shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from plateboard.functions.scoring import (
    DEFAULT_LIMIT_PCT,
    DEFAULT_TOP_K,
    average_points as avg_expr,
    inverse_share,
    negative_percentage as pct_expr,
    rounded_percentage,
    utc_date,
)
from plateboard.operators import approx, sinks
from plateboard.operators.labels import label_variants
from plateboard.operators.leaderboard import RESULT_MEASURES, leaderboard as leaderboard_op, limit_sweep, rank_summary
from plateboard.operators.ranking import VOLUME_ORDER, few_negatives, qualify, rank_rows, supported
from plateboard.operators.stability import leaderboard_shares
from plateboard.operators.storage import fresh_dir, materialize
from plateboard.operators.summary import EXACT, FLOOR, attach_threshold, key_summary as key_summary_op, totals
from plateboard.operators.windows import day_window_summary
from plateboard.plans.tables import table_path
from plateboard.sources.archive import project_reviews as project_op, read_reviews, signed_scores as signed_op

LEADERBOARD_SCHEMA = StructType(
    [
        StructField("cuisine", StringType()),
        StructField("reviews", LongType()),
        StructField("neg_reviews", LongType()),
        StructField("net_points", LongType()),
        StructField("avg_points", DoubleType()),
        StructField("rank", LongType()),
    ]
)

SWEEP_LIMITS = (5, 10, 15, 20, 25, 30)


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_reviews(spark, table_path(tables_dir, "reviews"))


def _summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_summary_op(_reviews(spark, tables_dir))


def project_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """cuisine, points and evaluation of every review, unchanged."""
    return project_op(_reviews(spark, tables_dir))


def signed_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """review_id, cuisine, a 0/1 negative flag and the signed points of every review."""
    return signed_op(_reviews(spark, tables_dir))


def key_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews, negative reviews and net signed points per cuisine."""
    return _summary(spark, tables_dir)


def total_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of reviews, repeated rows included."""
    return _reviews(spark, tables_dir).agg(F.count(F.lit(1)).alias("total_reviews"))


def distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of distinct cuisine values, null counted as one."""
    return _summary(spark, tables_dir).agg(F.count(F.lit(1)).alias("keys"))


def mean_reviews_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the static support threshold (reviews per cuisine, a double)."""
    t = totals(_summary(spark, tables_dir))
    return t.select(F.try_divide(F.col("total_reviews").cast("double"), F.col("keys").cast("double")).alias("threshold"))


def attach_threshold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cuisine summary with the archive-wide threshold."""
    return attach_threshold(_summary(spark, tables_dir), (), EXACT)


def negative_percentage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded share of negative reviews per cuisine, in percent."""
    s = _summary(spark, tables_dir)
    return s.select("cuisine", "reviews", "neg_reviews", pct_expr().alias("neg_pct"))


def average_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average signed points per review for each cuisine."""
    s = _summary(spark, tables_dir)
    return s.select("cuisine", "reviews", "net_points", avg_expr().alias("avg_points"))


def inverse_review_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All reviews over each cuisine's reviews, rounded to one decimal."""
    s = materialize(_summary(spark, tables_dir))
    t = totals(s).select("total_reviews")
    return s.crossJoin(F.broadcast(t)).select("cuisine", "reviews", inverse_share("total_reviews").alias("inverse_share"))


def rounded_negative_percentage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of negative reviews per cuisine, rounded to one decimal for display."""
    s = _summary(spark, tables_dir)
    return s.select("cuisine", rounded_percentage(pct_expr()).alias("neg_pct_rounded"))


def filter_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cuisines with at least the mean number of reviews per cuisine."""
    s = attach_threshold(_summary(spark, tables_dir), (), EXACT)
    return s.where(supported()).select("cuisine", "reviews", "neg_reviews", "net_points")


def filter_negative_share(spark: SparkSession, tables_dir: str, limit_pct: float = DEFAULT_LIMIT_PCT) -> DataFrame:
    """Cuisines whose negative share is strictly below ``limit_pct``."""
    return _summary(spark, tables_dir).where(few_negatives(limit_pct))


def qualified_keys(spark: SparkSession, tables_dir: str, limit_pct: float = DEFAULT_LIMIT_PCT) -> DataFrame:
    """Cuisines passing both the support threshold and the negative-share limit."""
    s = attach_threshold(_summary(spark, tables_dir), (), EXACT)
    return qualify(s, limit_pct).select("cuisine", "reviews", "neg_reviews", "net_points")


def sort_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cuisine ranked by its number of reviews."""
    return rank_rows(_summary(spark, tables_dir), "cuisine", (), VOLUME_ORDER)


def sort_by_score(spark: SparkSession, tables_dir: str, limit_pct: float = DEFAULT_LIMIT_PCT) -> DataFrame:
    """All qualified cuisines ranked by average points (no cut at ten)."""
    return rank_summary(_summary(spark, tables_dir), "cuisine", (), EXACT, limit_pct, None)


def top_k(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_K, limit_pct: float = DEFAULT_LIMIT_PCT) -> DataFrame:
    """The first ``k`` rows of the score ranking."""
    return rank_summary(_summary(spark, tables_dir), "cuisine", (), EXACT, limit_pct, k)


def leaderboard(spark: SparkSession, tables_dir: str, limit_pct: float = DEFAULT_LIMIT_PCT, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The archive leaderboard: the ``k`` best cuisines with enough reviews and few negative ones."""
    return leaderboard_op(_reviews(spark, tables_dir), "cuisine", (), EXACT, limit_pct, k)


def leaderboard_floor_threshold(spark: SparkSession, tables_dir: str, limit_pct: float = DEFAULT_LIMIT_PCT) -> DataFrame:
    """The archive leaderboard with the support threshold floored, as the stream jobs use it."""
    return leaderboard_op(_reviews(spark, tables_dir), "cuisine", (), FLOOR, limit_pct, DEFAULT_TOP_K)


def limit_sweep_leaderboard(spark: SparkSession, tables_dir: str, limits: tuple[int, ...] = SWEEP_LIMITS) -> DataFrame:
    """The leaderboard for each negative-share limit of ``limits``, from one scan."""
    return limit_sweep(_reviews(spark, tables_dir), limits)


def restaurant_leaderboard(spark: SparkSession, tables_dir: str, limit_pct: float = DEFAULT_LIMIT_PCT) -> DataFrame:
    """The leaderboard keyed by restaurant instead of cuisine."""
    return leaderboard_op(_reviews(spark, tables_dir), "restaurant_id", (), EXACT, limit_pct, DEFAULT_TOP_K)


def daily_leaderboard(spark: SparkSession, tables_dir: str, limit_pct: float = DEFAULT_LIMIT_PCT) -> DataFrame:
    """Each UTC posting day's ten best cuisines, judged on that day's reviews alone."""
    r = _reviews(spark, tables_dir).withColumn("day", utc_date("posted_at"))
    return leaderboard_op(r, "cuisine", ("day",), EXACT, limit_pct, DEFAULT_TOP_K)


def weekly_sliding_leaderboard(
    spark: SparkSession, tables_dir: str, days: int = 7, limit_pct: float = DEFAULT_LIMIT_PCT
) -> DataFrame:
    """Leaderboard of every seven-day window of posting days, one ending on each day."""
    r = _reviews(spark, tables_dir).withColumn("day", utc_date("posted_at"))
    per_day = key_summary_op(r, "cuisine", ("day",))
    windows = day_window_summary(per_day, "day", days)
    return rank_summary(windows, "cuisine", ("window_end",), FLOOR, limit_pct, DEFAULT_TOP_K)


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: a HyperLogLog estimate of the number of distinct cuisines."""
    return approx.approx_keys(_reviews(spark, tables_dir))


def approx_mean_reviews_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: exact review count and the estimated support threshold."""
    return approx.approx_threshold(_reviews(spark, tables_dir))


def cuisine_label_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cuisine labels that differ only by case, surrounding white space or Unicode form, with their reviews."""
    return label_variants(_reviews(spark, tables_dir), "cuisine")


def leaderboard_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cuisine with its rank, and how often it would be among the ten best, or the best, had other reviews come in."""
    return leaderboard_shares(_reviews(spark, tables_dir))


def result_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print the leaderboard's ten rows untruncated and return those rows."""
    return sinks.preview(leaderboard(spark, tables_dir), DEFAULT_TOP_K)


def leaderboard_export(spark: SparkSession, tables_dir: str, result_dir: str | None = None) -> DataFrame:
    """Write every qualified cuisine, ranked, as JSON lines; return the lines read back."""
    out = result_dir or fresh_dir(spark, "leaderboard_export")
    ranked = rank_summary(_summary(spark, tables_dir), "cuisine", (), EXACT, DEFAULT_LIMIT_PCT, None)
    sinks.write_json_lines(ranked.select("cuisine", *RESULT_MEASURES), out)
    return sinks.read_json_lines(spark, out, LEADERBOARD_SCHEMA)

