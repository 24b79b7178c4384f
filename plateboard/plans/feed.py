"""Batch jobs over the JSON-lines feed (``review_lines`` and its manifest ``feed_files``).

The feed is read as one static table here: every line is validated, valid
lines become reviews placed in the tick of their file, and each tick (or
window of ticks) gets its own leaderboard.  The streaming jobs in
:mod:`plateboard.streaming` compute the same results batch by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from plateboard.functions.scoring import DEFAULT_LIMIT_PCT, DEFAULT_TOP_K
from plateboard.operators import sinks
from plateboard.operators.leaderboard import leaderboard as leaderboard_op, rank_summary
from plateboard.operators.ranking import VOLUME_ORDER, qualify, rank_rows, with_average
from plateboard.operators.storage import fresh_dir, materialize
from plateboard.operators.summary import EXACT, FLOOR, attach_threshold, key_summary, totals, threshold_expr
from plateboard.operators.windows import window_summary
from plateboard.plans.archive import LEADERBOARD_SCHEMA
from plateboard.plans.tables import table_path
from plateboard.sources import feed as feed_src
from plateboard.sources.ingest import parse_lines, quarantine, valid_reviews

TICK = ("tick",)

QUARANTINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("value", StringType()),
        StructField("reason", StringType()),
    ]
)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_src.read_lines(spark, table_path(tables_dir, "review_lines"))


def _manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_src.read_manifest(spark, table_path(tables_dir, "feed_files"))


def _reviews_with_tick(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reviews of the feed, each in its file's tick."""
    parsed = parse_lines(_lines(spark, tables_dir))
    return feed_src.with_tick(valid_reviews(parsed), feed_src.file_ticks(_manifest(spark, tables_dir)))


def _tick_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_summary(_reviews_with_tick(spark, tables_dir), "cuisine", TICK)


def _stored_tick_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary of each tick, checkpointed for plans that need it twice: the feed is parsed once."""
    return materialize(_tick_summary(spark, tables_dir))


# -- ingest ------------------------------------------------------------------


def store_parsed(parsed: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Write parsed feed lines once under ``out``; return (reviews, quarantine).

    A valid line is stored as its review fields only, an invalid one with
    its raw text and reason, so the write is far smaller than the feed.  Both
    outputs are read back from the write with declared schemas: the lineage
    is cut there, and the quarantine stays for inspection and replay.
    """
    bad = F.col("reason").isNotNull()
    compact = parsed.withColumn("value", F.when(bad, F.col("value"))).withColumn(
        "status", F.when(bad, F.lit("invalid")).otherwise(F.lit("valid"))
    )
    compact.write.mode("overwrite").partitionBy("status").parquet(f"{out}/parsed")
    stored = parsed.sparkSession.read.schema(compact.schema).parquet(f"{out}/parsed")
    reviews = stored.where(F.col("status") == "valid").drop("value", "reason", "status")
    return reviews, quarantine(stored.where(F.col("status") == "invalid"))


def json_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every valid feed line as a review (file, line, tick, cuisine, evaluation, points).

    Invalid lines are kept in the quarantine under ``work_dir/parsed``.
    """
    out = work_dir or fresh_dir(spark, "json_ingest")
    reviews, _ = store_parsed(parse_lines(_lines(spark, tables_dir)), out)
    r = feed_src.with_tick(reviews, feed_src.file_ticks(_manifest(spark, tables_dir)))
    return r.select("file_name", "line_no", "tick", "cuisine", "evaluation", "points")


def json_ingest_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed as reviews, or a failed job naming an invalid line.

    Every line is checked before any row is returned; the parsed feed is
    written once, for the check and the result.
    """
    reviews, bad_lines = store_parsed(parse_lines(_lines(spark, tables_dir)), fresh_dir(spark, "json_ingest_strict"))
    assert_none(bad_lines)
    r = feed_src.with_tick(reviews, feed_src.file_ticks(_manifest(spark, tables_dir)))
    return r.select("file_name", "line_no", "tick", "cuisine", "evaluation", "points")


def assert_none(bad_lines: DataFrame) -> None:
    """Raise ``ValueError`` naming one of the invalid lines, if there are any."""
    bad = bad_lines.select("file_name", "line_no", "reason").first()
    if bad:
        raise ValueError(f"invalid feed line {bad['file_name']}:{bad['line_no']} ({bad['reason']})")


def ingest_quarantine(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Write every invalid line with its raw text and reason to a quarantine table; return it."""
    out = quarantine_dir or fresh_dir(spark, "quarantine")
    bad = quarantine(parse_lines(_lines(spark, tables_dir)))
    bad.write.mode("overwrite").parquet(out)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(out)


def ingest_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: its tick and its line, valid-line and invalid-line counts."""
    parsed = parse_lines(_lines(spark, tables_dir))
    per_file = parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reason").isNull()).alias("valid_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("invalid_lines"),
    )
    files = _manifest(spark, tables_dir).select("file_name", F.col("tick").cast("long").alias("tick"))
    joined = files.join(per_file, "file_name", "left")
    return joined.select(
        "file_name",
        "tick",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("lines", "valid_lines", "invalid_lines")],
    )


# -- per tick ----------------------------------------------------------------


def batch_key_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews, negative reviews and net points per tick and cuisine."""
    return _tick_summary(spark, tables_dir)


def batch_total_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid reviews per tick."""
    return _reviews_with_tick(spark, tables_dir).groupBy("tick").agg(F.count(F.lit(1)).alias("total_reviews"))


def batch_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct cuisines per tick, null counted as one."""
    return _tick_summary(spark, tables_dir).groupBy("tick").agg(F.count(F.lit(1)).alias("keys"))


def batch_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tick's review count and cuisine count in one row."""
    return totals(_tick_summary(spark, tables_dir), TICK).select("tick", "total_reviews", "keys")


def batch_mean_reviews_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tick's floored support threshold."""
    t = totals(_tick_summary(spark, tables_dir), TICK)
    return t.select("tick", threshold_expr(FLOOR).alias("threshold"))


def batch_attach_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every per-tick cuisine summary with its own tick's floored threshold."""
    return attach_threshold(_stored_tick_summary(spark, tables_dir), TICK, FLOOR)


def batch_qualified_keys(spark: SparkSession, tables_dir: str, limit_pct: float = DEFAULT_LIMIT_PCT) -> DataFrame:
    """Per tick, the qualified cuisines with their average points."""
    q = qualify(attach_threshold(_stored_tick_summary(spark, tables_dir), TICK, FLOOR), limit_pct)
    return with_average(q).select("tick", "cuisine", "reviews", "neg_reviews", "net_points", "avg_points")


def batch_sort_by_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within each tick, every cuisine ranked by its number of reviews."""
    return rank_rows(_tick_summary(spark, tables_dir), "cuisine", TICK, VOLUME_ORDER)


def batch_sort_by_score(spark: SparkSession, tables_dir: str, limit_pct: float = DEFAULT_LIMIT_PCT) -> DataFrame:
    """Within each tick, all qualified cuisines ranked by average points."""
    return rank_summary(_stored_tick_summary(spark, tables_dir), "cuisine", TICK, FLOOR, limit_pct, None)


def batch_top_k(
    spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_K, limit_pct: float = DEFAULT_LIMIT_PCT
) -> DataFrame:
    """The first ``k`` rows of each tick's score ranking."""
    return rank_summary(_stored_tick_summary(spark, tables_dir), "cuisine", TICK, FLOOR, limit_pct, k)


# -- windows of ticks ----------------------------------------------------------


def _window_summary(spark: SparkSession, tables_dir: str, summary: DataFrame, size: int, slide: int) -> DataFrame:
    last = feed_src.max_tick(_manifest(spark, tables_dir)).select(F.col("max_tick").alias("last"))
    return window_summary(summary, "tick", size, slide, last)


def tumbling_window(spark: SparkSession, tables_dir: str, size: int = 4) -> DataFrame:
    """Per-cuisine summaries over non-overlapping windows of ``size`` ticks."""
    return _window_summary(spark, tables_dir, _tick_summary(spark, tables_dir), size, size)


def sliding_window(spark: SparkSession, tables_dir: str, size: int = 4, slide: int = 2) -> DataFrame:
    """Per-cuisine summaries over windows of ``size`` ticks starting every ``slide`` ticks."""
    return _window_summary(spark, tables_dir, _tick_summary(spark, tables_dir), size, slide)


def window_leaderboard_backfill(
    spark: SparkSession,
    tables_dir: str,
    size: int = 4,
    slide: int = 4,
    limit_pct: float = DEFAULT_LIMIT_PCT,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """The windowed leaderboard of the whole feed history, as one batch job."""
    windows = _window_summary(spark, tables_dir, _stored_tick_summary(spark, tables_dir), size, slide)
    return rank_summary(windows, "cuisine", ("window_end",), FLOOR, limit_pct, k)


# -- the static leaderboard over raw lines ---------------------------------------


def leaderboard_from_lines(
    spark: SparkSession,
    tables_dir: str,
    limit_pct: float = DEFAULT_LIMIT_PCT,
    result_dir: str | None = None,
) -> DataFrame:
    """Validate every line, quarantine the bad ones, rank the good ones.

    The lines are parsed once and written once, valid and invalid apart: a
    valid line is stored as its three review fields only, an invalid one
    with its raw text and reason, so the write is far smaller than the feed.
    The reviews are read from that write, where the invalid lines stay for
    replay, and the full ranked list is written as JSON lines beside it.
    Returns the ten best.
    """
    out = result_dir or fresh_dir(spark, "leaderboard_from_lines")
    reviews, _ = store_parsed(parse_lines(_lines(spark, tables_dir)), out)
    reviews = reviews.select("cuisine", "evaluation", "points")
    ranked = leaderboard_op(reviews, "cuisine", (), EXACT, limit_pct, None)
    sinks.write_json_lines(ranked, f"{out}/result")
    result = sinks.read_json_lines(spark, f"{out}/result", LEADERBOARD_SCHEMA)
    return result.where(F.col("rank") <= DEFAULT_TOP_K)


def fractional_points_leaderboard(
    spark: SparkSession, tables_dir: str, limit_pct: float = DEFAULT_LIMIT_PCT, work_dir: str | None = None
) -> DataFrame:
    """The static leaderboard over raw lines whose points may be any finite number, summed as doubles.

    Invalid lines are kept in the quarantine under ``work_dir/parsed``.
    """
    parsed = parse_lines(_lines(spark, tables_dir), fractions=True)
    reviews, _ = store_parsed(parsed, work_dir or fresh_dir(spark, "fractional_points_leaderboard"))
    return leaderboard_op(reviews, "cuisine", (), EXACT, limit_pct, DEFAULT_TOP_K)


def leaderboard_from_lines_strict(
    spark: SparkSession, tables_dir: str, limit_pct: float = DEFAULT_LIMIT_PCT
) -> DataFrame:
    """The static leaderboard over raw lines, failing on the first invalid line.

    Every line is validated before any result exists; on failure no result is
    written or returned.
    """
    reviews, bad_lines = store_parsed(parse_lines(_lines(spark, tables_dir)), fresh_dir(spark, "leaderboard_from_lines_strict"))
    assert_none(bad_lines)
    return leaderboard_op(reviews, "cuisine", (), EXACT, limit_pct, DEFAULT_TOP_K)

