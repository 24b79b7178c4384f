"""The leaderboard operator: summary -> threshold -> qualification -> ranking.

One implementation serves every scope: the whole archive, each tick of the
feed, each window of ticks or days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateboard.functions.scoring import DEFAULT_LIMIT_PCT, DEFAULT_TOP_K
from plateboard.operators.ranking import SCORE_ORDER, qualify, rank_rows, with_average
from plateboard.operators.storage import materialize
from plateboard.operators.summary import EXACT, attach_threshold, key_summary

RESULT_MEASURES = ("reviews", "neg_reviews", "net_points", "avg_points", "rank")


def rank_summary(
    summary: DataFrame,
    key: str = "cuisine",
    scope: Sequence[str] = (),
    threshold: str = EXACT,
    limit_pct: float = DEFAULT_LIMIT_PCT,
    k: int | None = DEFAULT_TOP_K,
) -> DataFrame:
    """Qualify and rank a finished summary; ``k=None`` keeps every qualified key."""
    qualified = qualify(attach_threshold(summary, scope, threshold), limit_pct)
    ranked = rank_rows(with_average(qualified), key, scope, SCORE_ORDER, k)
    return ranked.select(*scope, key, *RESULT_MEASURES)


def leaderboard(
    reviews: DataFrame,
    key: str = "cuisine",
    scope: Sequence[str] = (),
    threshold: str = EXACT,
    limit_pct: float = DEFAULT_LIMIT_PCT,
    k: int | None = DEFAULT_TOP_K,
) -> DataFrame:
    """Leaderboard of ``reviews`` (columns ``key``, ``evaluation``, ``points`` and the scope)."""
    summary = key_summary(reviews, key, scope)
    if scope:  # without one, the threshold step stores it
        summary = materialize(summary)
    return rank_summary(summary, key, scope, threshold, limit_pct, k)


def limit_sweep(
    reviews: DataFrame,
    limits: Sequence[int],
    key: str = "cuisine",
    threshold: str = EXACT,
    k: int | None = DEFAULT_TOP_K,
) -> DataFrame:
    """The leaderboard for several negative-share limits from one summary.

    The summary and its threshold are computed once; each summary row is
    paired with the (small, fixed) list of limits, and ``limit_pct`` then
    acts as the scope of the ranking.
    """
    summary = key_summary(reviews, key)
    with_thr = attach_threshold(summary, (), threshold)
    paired = with_thr.withColumn("limit_pct", F.explode(F.array(*[F.lit(int(x)).cast("long") for x in limits])))
    qualified = paired.where(
        (F.col("reviews") >= F.col("threshold"))
        & ((F.col("neg_reviews").cast("double") / F.col("reviews").cast("double")) * F.lit(100.0) < F.col("limit_pct"))
    )
    ranked = rank_rows(with_average(qualified), key, ("limit_pct",), SCORE_ORDER, k)
    return ranked.select("limit_pct", key, *RESULT_MEASURES)
