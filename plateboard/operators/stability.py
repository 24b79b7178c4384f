"""How far a leaderboard depends on chance: the board of many random redraws of its reviews."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateboard.functions.scoring import DEFAULT_LIMIT_PCT, DEFAULT_TOP_K, is_negative, signed_points
from plateboard.operators.leaderboard import rank_summary
from plateboard.operators.ranking import SCORE_ORDER, few_negatives, rank_rows, with_average
from plateboard.operators.storage import materialize
from plateboard.operators.summary import EXACT, MEASURES, resum

#: Redraws of the reviews: a share is then off by 0.008 (one standard deviation) at most.
REDRAWS = 4000
#: Parts that the cuisines are dealt to; each is redrawn by a task of its own.
PARTS = 128
#: Numbers that a task draws at a time.
_AT_ONCE = 2_000_000

_DRAWN = "redraw long, cuisine string, reviews long, neg_reviews long, net_points long, keys long"


def _redraw_part(sizes: np.ndarray, least: float, seed: int):
    """Redraws one part; ``sizes[i, part]`` is the number of reviews that redraw ``i`` takes from it.

    Returns cuisines with at least ``least`` reviews, and a row without measures that counts the part's cuisines.
    """

    def redraw(key: tuple, kinds: pd.DataFrame) -> Iterator[pd.DataFrame]:
        # in a fixed order, so that a task that runs again draws the same
        kinds = kinds.sort_values(["cuisine", "neg", "points"], na_position="first", ignore_index=True)
        codes, names = pd.factorize(kinds["cuisine"], use_na_sentinel=False)
        names = np.array([None if pd.isna(n) else n for n in names], dtype=object)
        starts = np.flatnonzero(np.diff(codes, prepend=-1))
        n, neg, points = (kinds[c].to_numpy(np.int64) for c in ("n", "neg", "points"))
        rng = np.random.default_rng([seed, int(key[0])])
        taken = sizes[:, int(key[0])]
        step = max(1, _AT_ONCE // len(kinds))
        for first in range(0, len(taken), step):
            drawn = rng.multinomial(taken[first : first + step], n / n.sum())
            reviews, negatives, net = (np.add.reduceat(drawn * w, starts, axis=1) for w in (1, neg, points))
            i, j = np.nonzero(reviews >= max(least, 1))
            found = {"redraw": i + first, "cuisine": names[j], "reviews": reviews[i, j], "neg_reviews": negatives[i, j], "net_points": net[i, j]}
            yield pd.DataFrame(found | {"keys": None})
            keys = (reviews > 0).sum(axis=1)
            yield pd.DataFrame({"redraw": np.arange(len(keys)) + first, "cuisine": None, **dict.fromkeys(MEASURES), "keys": keys})

    def run(key, kinds):
        return pd.concat([frame.astype({m: "Int64" for m in (*MEASURES, "keys")}) for frame in redraw(key, kinds)])

    return run


def leaderboard_shares(
    reviews: DataFrame, limit_pct: float = DEFAULT_LIMIT_PCT, k: int = DEFAULT_TOP_K, redraws: int = REDRAWS, parts: int = PARTS, seed: int = 7
) -> DataFrame:
    """Every cuisine with its rank and the shares of redraws in which it is among the first ``k`` and is the first.

    A redraw takes as many reviews as there are, at random with replacement.  Reviews of one
    cuisine, verdict and score are alike, so only their numbers are drawn: first how many
    reviews fall to each part of the cuisines (``redraws`` x ``parts`` numbers, drawn once),
    then, in each part's task, how many to each kind.  The same ``seed`` gives the same shares.
    No reviews give no rows.
    """
    kinds = reviews.groupBy("cuisine", is_negative().cast("long").alias("neg"), signed_points().alias("points")).agg(F.count(F.lit(1)).alias("n"))
    kinds = materialize(kinds.withColumn("part", F.pmod(F.xxhash64("cuisine"), F.lit(parts))))
    measures = kinds.select("cuisine", F.col("n").alias("reviews"), (F.col("neg") * F.col("n")).alias("neg_reviews"),
                            (F.col("points") * F.col("n")).alias("net_points"))
    summary = materialize(resum(measures, "cuisine", ()))

    sizes = np.zeros(parts)
    for row in kinds.groupBy("part").agg(F.sum("n").alias("n")).collect():  # at most ``parts`` rows
        sizes[row["part"]] = row["n"]
    total = int(sizes.sum())
    taken = np.random.default_rng(seed).multinomial(total, sizes / max(total, 1), size=redraws) if total else np.zeros((redraws, parts), int)
    # no redraw has more cuisines than there are, so none has a lower threshold than this
    least = total / max(summary.count(), 1) * (1 - 1e-9)
    drawn = materialize(kinds.groupBy("part").applyInPandas(_redraw_part(taken, least, seed), _DRAWN))

    keys = drawn.where("keys is not null").groupBy("redraw").agg((F.lit(float(total)) / F.sum("keys")).alias("threshold"))
    able = drawn.where("keys is null").drop("keys").join(F.broadcast(keys), "redraw").where(F.col("reviews") >= F.col("threshold"))
    boards = rank_rows(with_average(able.where(few_negatives(limit_pct))), "cuisine", ("redraw",), SCORE_ORDER, k)
    shares = boards.groupBy("cuisine").agg(
        (F.count(F.lit(1)) / F.lit(redraws)).alias("top_ten_share"), (F.count_if(F.col("rank") == 1) / F.lit(redraws)).alias("first_share")
    )
    board = rank_summary(summary, "cuisine", (), EXACT, limit_pct, k).select("cuisine", "rank")
    # one row a cuisine from each side, put together by grouping because null is a cuisine
    sides = summary.select("cuisine").unionByName(shares, True).unionByName(board, True)
    return sides.groupBy("cuisine").agg(
        F.max("rank").alias("rank"), *[F.coalesce(F.max(c), F.lit(0.0)).alias(c) for c in ("top_ten_share", "first_share")]
    )
