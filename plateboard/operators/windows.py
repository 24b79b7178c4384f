"""Windows over numbered batches (ticks, two-day batches or days).

A window of ``W`` batches that slides every ``S`` batches ends at each batch
``e`` with ``(e + 1) % S == 0`` and holds batches ``max(0, e - W + 1)`` to
``e``.  ``S < W`` overlaps windows, ``S > W`` leaves batches out, ``S = W``
tiles them.  Windows end no later than the last batch of the feed.

Because the three measures are additive, the windows are built from the
per-batch summary rather than from raw reviews: each summary row is copied to
the few window ends that contain its batch (at most ``ceil(W / S)``) and the
copies are summed again.  The shuffle therefore carries one row per batch,
key and window, never the raw reviews a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateboard.operators.storage import materialize
from plateboard.operators.summary import resum


def last_batch_of(batch_summary: DataFrame, batch_col: str) -> DataFrame:
    """One row: the last batch of a summary, in column ``last``."""
    return batch_summary.agg(F.max(F.col(batch_col).cast("long")).alias("last"))


def window_ends(batch: Column, size: int, slide: int, last: Column) -> Column:
    """Array of the window ends that contain ``batch`` (empty if it falls between windows)."""
    if size < 1 or slide < 1:
        raise ValueError("window size and slide must be positive")
    first = batch + F.pmod(F.lit(slide - 1) - batch, F.lit(slide))
    upper = F.least(batch + F.lit(size - 1), last)
    return F.when(first <= upper, F.sequence(first, upper, F.lit(slide).cast("long"))).otherwise(
        F.array().cast("array<bigint>")
    )


def window_summary(
    batch_summary: DataFrame,
    batch_col: str,
    size: int,
    slide: int,
    last_batch: DataFrame,
    key: str = "cuisine",
    end_col: str = "window_end",
) -> DataFrame:
    """Sum a per-batch summary into windows keyed by ``end_col``.

    ``last_batch`` is a one-row DataFrame with column ``last``: no window ends
    after it.  Being a single row, it is broadcast.
    """
    b = F.col(batch_col).cast("long")
    exploded = batch_summary.crossJoin(F.broadcast(last_batch.select(F.col("last").cast("long").alias("_last")))).select(
        F.explode(window_ends(b, size, slide, F.col("_last"))).alias(end_col),
        key,
        "reviews",
        "neg_reviews",
        "net_points",
    )
    return resum(exploded, key, (end_col,))


def day_window_summary(
    day_summary: DataFrame,
    day_col: str,
    days: int,
    key: str = "cuisine",
    end_col: str = "window_end",
) -> DataFrame:
    """Sliding windows of ``days`` calendar days, one ending on every day.

    Windows end from the first to the last day present in ``day_summary``.
    The day summary (one row per day and key) is checkpointed first, so the
    last day and the windows come from one scan of the input.
    """
    numbered = materialize(day_summary).withColumn("_day", F.unix_date(F.col(day_col)).cast("long"))
    summed = window_summary(numbered, "_day", days, 1, last_batch_of(numbered, "_day"), key, "_end")
    return summed.select(F.date_from_unix_date(F.col("_end").cast("int")).alias(end_col), key, "reviews", "neg_reviews", "net_points")
