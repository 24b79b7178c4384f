"""Leaderboards over windows of posting time, with late reviews dropped by a watermark.

The feed is read as a stream; each valid review with an ISO-8601 UTC
``posted_at`` is placed in the clock hour it was posted in.  Spark's
event-time watermark (latest posting time seen in earlier batches minus the
allowed delay) drops a review whose window has already ended by then, and
lets Spark drop that window's state.  Window aggregates are kept in Spark's
checkpointed state store; each batch emits the windows it changed (update
mode), and the leaderboard of a window is ranked from its latest aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateboard.functions.scoring import DEFAULT_LIMIT_PCT, DEFAULT_TOP_K, is_negative, signed_points
from plateboard.operators.leaderboard import rank_summary
from plateboard.operators.summary import FLOOR
from plateboard.sources.ingest import line_field, parse_lines, utc_time, valid_reviews
from plateboard.streaming.batches import write_partitions
from plateboard.streaming.runner import BatchHandler

DEFAULT_DELAY = "30 minutes"
DEFAULT_WINDOW = "1 hour"


def posted_reviews(lines: DataFrame) -> DataFrame:
    """Valid reviews with a UTC posting time (``posted_at`` timestamp); others are skipped."""
    posted = {"posted_at": utc_time(line_field("posted_at"))}
    return valid_reviews(parse_lines(lines, fields=posted)).where(F.col("posted_at").isNotNull())


def window_aggregates(reviews: DataFrame, delay: str = DEFAULT_DELAY, window: str = DEFAULT_WINDOW) -> DataFrame:
    """Per posting-time window and cuisine: reviews, negative reviews and net points."""
    w = reviews.withWatermark("posted_at", delay).groupBy(F.window("posted_at", window).alias("w"), "cuisine")
    agg = w.agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(is_negative()).alias("neg_reviews"),
        F.sum(signed_points()).alias("net_points"),
    )
    return agg.select(F.col("w.start").alias("window_start"), "cuisine", "reviews", "neg_reviews", "net_points")


def record_updates(updates_dir: str) -> BatchHandler:
    """Keep each batch's changed window aggregates (their current values), per batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_partitions(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), updates_dir, "batch_id")

    return handle


def latest_aggregates(spark: SparkSession, updates_dir: str) -> DataFrame:
    """The last emitted value of every window and cuisine."""
    u = spark.read.parquet(updates_dir)
    latest = u.groupBy("window_start", "cuisine").agg(
        F.max_by(F.struct("reviews", "neg_reviews", "net_points"), F.col("batch_id")).alias("v")
    )
    return latest.select("window_start", "cuisine", "v.reviews", "v.neg_reviews", "v.net_points")


def event_time_leaderboard(
    spark: SparkSession, updates_dir: str, limit_pct: float = DEFAULT_LIMIT_PCT, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Leaderboard of every posting-time window, floored threshold, ranked from the latest aggregates."""
    return rank_summary(latest_aggregates(spark, updates_dir), "cuisine", ("window_start",), FLOOR, limit_pct, k)
