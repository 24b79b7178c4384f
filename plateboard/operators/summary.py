"""Per-key summaries, scope totals and the support threshold.

A *scope* is the set of columns that cuts the data into independent
leaderboards: no column for the whole archive, ``tick`` for one micro-batch,
``window_end`` for a window of batches, ``day`` for a calendar day.

The three measures of a key (reviews, negative reviews, signed points) are
additive, so a summary can be re-summed over coarser scopes.  Key counts and
ratios are not additive: they are always derived from a finished summary.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateboard.functions.scoring import is_negative, signed_points
from plateboard.operators.storage import materialize

MEASURES = ("reviews", "neg_reviews", "net_points")

EXACT = "exact"
FLOOR = "floor"


def scored(reviews: DataFrame, key: str = "cuisine", scope: Sequence[str] = ()) -> DataFrame:
    """One row per review: scope, key, a negative flag and the signed points."""
    return reviews.select(
        *scope,
        key,
        is_negative().cast("long").alias("neg_review"),
        signed_points().alias("signed_points"),
    )


def key_summary(reviews: DataFrame, key: str = "cuisine", scope: Sequence[str] = ()) -> DataFrame:
    """Reviews, negative reviews and net signed points per scope and key.

    The key is taken as is: no trimming, case folding or Unicode
    normalisation, and null is a key of its own.  Spark plans this as a
    partial aggregate before the shuffle and a final one after it, so a hot
    key is combined map-side and never ships its raw rows.
    """
    neg = is_negative()
    return reviews.groupBy(*scope, key).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(neg).alias("neg_reviews"),
        F.sum(signed_points()).alias("net_points"),
    )


def resum(summary: DataFrame, key: str, scope: Sequence[str]) -> DataFrame:
    """Re-aggregate an exploded or unioned summary to one row per scope and key."""
    return summary.groupBy(*scope, key).agg(*[F.sum(m).alias(m) for m in MEASURES])


def totals(summary: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Review and key counts of each scope, from a finished summary.

    ``keys`` counts summary rows, so a null key counts as one key (unlike
    ``countDistinct``, which skips nulls).  The negative and point totals
    are kept too; they also keep the summary's partial aggregate identical in
    both branches of a plan, so Spark reuses its shuffle instead of scanning
    the input a second time.
    """
    aggs = [
        F.sum("reviews").alias("total_reviews"),
        F.count(F.lit(1)).alias("keys"),
        F.sum("neg_reviews").alias("total_neg_reviews"),
        F.sum("net_points").alias("total_net_points"),
    ]
    if scope:
        return summary.groupBy(*scope).agg(*aggs)
    return summary.agg(*aggs)


def threshold_expr(mode: str = EXACT, total: str = "total_reviews", keys: str = "keys") -> Column:
    """Mean reviews per key: a double (``exact``) or floored to a bigint (``floor``)."""
    if mode == EXACT:
        return F.try_divide(F.col(total).cast("double"), F.col(keys).cast("double"))
    if mode == FLOOR:
        return F.expr(f"{total} div nullif({keys}, 0)")
    raise ValueError(f"threshold mode must be {EXACT!r} or {FLOOR!r}, got {mode!r}")


def attach_threshold(summary: DataFrame, scope: Sequence[str] = (), mode: str = EXACT) -> DataFrame:
    """Give every summary row the threshold of its own scope.

    Without a scope the summary is first written to the checkpoint folder,
    so the totals and the rows they filter share one scan of the input.  With
    a scope, callers store a summary that is costly to compute twice.  The totals are one
    row of a few numbers per scope (a batch, a window or a day), which bounds
    the broadcast: a century of hourly windows takes under 100 MB.  The
    summary itself is never gathered by scope, however many keys a scope has.
    """
    if not scope:
        summary = materialize(summary)
        t = totals(summary).select(threshold_expr(mode).alias("threshold"))
        return summary.crossJoin(F.broadcast(t))
    t = totals(summary, scope).select(*[F.col(c).alias(f"_{c}") for c in scope], threshold_expr(mode).alias("threshold"))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in scope])
    return summary.join(F.broadcast(t), same).drop(*[f"_{c}" for c in scope])
