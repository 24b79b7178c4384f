"""Connected components of a graph given as links between long node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateboard.llm.common import stored


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _star(links: DataFrame) -> DataFrame:
    """Links each node's neighbours to the smallest of them; ``links`` must hold a > b."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (the smallest node reachable) for every node on a link.

    ``links`` has long columns ``a`` and ``b``; direction, repeats and self-links do
    not matter.  Alternates the "large star" and "small star" steps, which keep
    components intact and shrink every one to a star around its smallest node in a
    logarithmic number of rounds.  Each round is written to the shared checkpoint
    folder, so a lost executor costs one round at most.  No links give no rows.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = stored(links.select("a", "b").where("a != b").select(high, low).distinct(), "components")
    seen = _fingerprint(links)
    while seen[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(_star(large.distinct()), "components")
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
