"""Qualification and ranking of key summaries.

A key qualifies when it has at least the threshold's number of reviews
(inclusive) and its negative share is strictly below the limit.  Qualified
keys are ordered by average points descending, then reviews descending,
then the key ascending by code point with null first; the key is unique in
its scope, so the order is total and ranks never tie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateboard.functions.scoring import DEFAULT_LIMIT_PCT, average_points, negative_percentage

SCORE_ORDER = "score"
VOLUME_ORDER = "volume"


def supported(threshold: str = "threshold") -> Column:
    """At least the mean number of reviews per key (inclusive)."""
    return F.col("reviews") >= F.col(threshold)


def few_negatives(limit_pct: float = DEFAULT_LIMIT_PCT) -> Column:
    """Negative share strictly below ``limit_pct`` percent."""
    return negative_percentage() < F.lit(float(limit_pct))


def qualify(with_threshold: DataFrame, limit_pct: float = DEFAULT_LIMIT_PCT) -> DataFrame:
    """Keep the keys that pass both the support threshold and the negative-share limit."""
    return with_threshold.where(supported() & few_negatives(limit_pct))


def with_average(df: DataFrame) -> DataFrame:
    return df.withColumn("avg_points", average_points())


def order_columns(key: str, order: str = SCORE_ORDER) -> list[Column]:
    """Sort keys of the leaderboard (``score``) or of the volume ranking (``volume``)."""
    if order == SCORE_ORDER:
        return [F.col("avg_points").desc(), F.col("reviews").desc(), F.col(key).asc_nulls_first()]
    if order == VOLUME_ORDER:
        return [F.col("reviews").desc(), F.col(key).asc_nulls_first()]
    raise ValueError(f"unknown order {order!r}")


def rank_rows(
    df: DataFrame,
    key: str,
    scope: Sequence[str] = (),
    order: str = SCORE_ORDER,
    k: int | None = None,
) -> DataFrame:
    """Add a gap-free ``rank`` (bigint) within each scope, optionally keeping ``rank <= k``.

    With ``k`` Spark plans a per-partition group limit before the shuffle by
    scope (``WindowGroupLimit``), so only the best ``k`` rows of each scope and
    partition travel to the task that assigns the final ranks.  Without a
    scope and without ``k`` every row is ranked by :func:`global_rank`, which
    never gathers the rows in one task.
    """
    if not scope and k is None:
        return global_rank(df, order_columns(key, order))
    w = Window.orderBy(*order_columns(key, order))
    if scope:
        w = Window.partitionBy(*scope).orderBy(*order_columns(key, order))
    ranked = df.withColumn("rank", F.row_number().over(w).cast("long"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= F.lit(int(k)))
    return ranked


_ROW_BITS = 33


def global_rank(df: DataFrame, order: list[Column]) -> DataFrame:
    """Rank every row of ``df`` (1, 2, 3 ... in ``order``) without a single-task sort.

    The rows are range-partitioned and sorted by ``order``; each row gets
    its partition index and position from ``monotonically_increasing_id``,
    and the sorted rows are checkpointed so those ids stay fixed.  A row's
    rank is the number of rows in earlier partitions plus its position.
    The per-partition counts are one row per partition, a bound that makes
    their broadcast safe.
    """
    from plateboard.operators.storage import materialize

    cols = df.columns
    ordered = materialize(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_id"), _ROW_BITS)
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    ranked = ordered.join(F.broadcast(offsets), part == F.col("_part"))
    return ranked.select(*cols, (F.col("_offset") + position + 1).cast("long").alias("rank"))
