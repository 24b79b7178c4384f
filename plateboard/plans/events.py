"""Leaderboards over stand-in reviews built from a generic ``events`` table.

Each event becomes one review: the user id (as decimal text) is the key, an
``error`` event is a negative review, and the integer field ``k`` of the
JSON ``props`` text gives the points.  Events are grouped into batches of two
calendar days counted from 2023-12-31, which makes a finite stream of numbered
batches for the per-batch and windowed jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateboard.functions.scoring import DEFAULT_TOP_K, NEGATIVE_LABEL
from plateboard.operators.leaderboard import leaderboard as leaderboard_op, rank_summary
from plateboard.operators.storage import materialize
from plateboard.operators.summary import EXACT, FLOOR, key_summary
from plateboard.operators.windows import last_batch_of, window_summary
from plateboard.plans.tables import table_path

# Batches are two-day periods counted from this date.
BATCH_EPOCH = "2023-12-31"
BATCH_DAYS = 2
# The event type that stands for a negative review.
ERROR_EVENT = "error"
# Negative-share limit of the static events leaderboard, in percent.
EVENTS_LIMIT_PCT = 20
BATCH_LIMIT_PCT = 10

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def event_reviews(events: DataFrame) -> DataFrame:
    """cuisine, evaluation, points and batch_id for every event whose props has an integer ``k``."""
    props = F.expr("try_parse_json(props)")
    k_type = F.expr("schema_of_variant(variant_get(try_parse_json(props), '$.k'))")
    batch = F.floor(F.datediff(F.to_date("ts"), F.lit(BATCH_EPOCH).cast("date")) / F.lit(BATCH_DAYS)).cast("long")
    staged = events.select(
        F.col("user_id").cast("string").alias("cuisine"),
        F.when(F.col("event_type").eqNullSafe(ERROR_EVENT), F.lit(NEGATIVE_LABEL))
        .otherwise(F.lit("Positive"))
        .alias("evaluation"),
        props.alias("_p"),
        k_type.alias("_kt"),
        batch.alias("batch_id"),
    )
    return staged.where(F.col("_kt").isin(*_INTEGER_TYPES)).select(
        "cuisine", "evaluation", F.expr("variant_get(_p, '$.k', 'bigint')").alias("points"), "batch_id"
    )


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return event_reviews(spark.read.parquet(table_path(tables_dir, "events")))


def _batched_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stand-in reviews from batch 0 on, where windows begin."""
    return _reviews(spark, tables_dir).where(F.col("batch_id") >= 0)


def events_leaderboard(spark: SparkSession, tables_dir: str, limit_pct: float = EVENTS_LIMIT_PCT) -> DataFrame:
    """Static leaderboard of the stand-in reviews."""
    return leaderboard_op(_reviews(spark, tables_dir), "cuisine", (), EXACT, limit_pct, DEFAULT_TOP_K)


def events_batch_leaderboard(spark: SparkSession, tables_dir: str, limit_pct: float = BATCH_LIMIT_PCT) -> DataFrame:
    """Per two-day batch leaderboard, floored per-batch threshold."""
    r = _reviews(spark, tables_dir).where(F.col("batch_id").isNotNull())
    return leaderboard_op(r, "cuisine", ("batch_id",), FLOOR, limit_pct, DEFAULT_TOP_K)


def _events_windows(spark: SparkSession, tables_dir: str, size: int, slide: int, limit_pct: float) -> DataFrame:
    r = _batched_reviews(spark, tables_dir)
    per_batch = materialize(key_summary(r, "cuisine", ("batch_id",)))
    windows = window_summary(per_batch, "batch_id", size, slide, last_batch_of(per_batch, "batch_id"))
    return rank_summary(windows, "cuisine", ("window_end",), FLOOR, limit_pct, DEFAULT_TOP_K)


def events_window_leaderboard(spark: SparkSession, tables_dir: str, size: int = 4, slide: int = 4) -> DataFrame:
    """Leaderboard per window of four batches, every four batches."""
    return _events_windows(spark, tables_dir, size, slide, BATCH_LIMIT_PCT)


def events_sliding_leaderboard(spark: SparkSession, tables_dir: str, size: int = 4, slide: int = 2) -> DataFrame:
    """Leaderboard per window of four batches, every two batches."""
    return _events_windows(spark, tables_dir, size, slide, BATCH_LIMIT_PCT)
