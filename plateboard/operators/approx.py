"""Approximate key counts for inputs too large for an exact distinct count.

HyperLogLog++ sketches are merged map-side, so every row is counted (no
sampling) while the shuffle carries fixed-size sketches instead of keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation asked of the sketch; one percent keeps the
# estimate well inside a five percent error band.
DEFAULT_RSD = 0.01


def approx_keys(reviews: DataFrame, key: str = "cuisine", rsd: float = DEFAULT_RSD) -> DataFrame:
    """One row: ``keys_estimate`` (double), counting a null key as one value when present."""
    has_null = F.max(F.when(F.col(key).isNull(), F.lit(1)).otherwise(F.lit(0)))
    est = F.approx_count_distinct(key, rsd) + F.coalesce(has_null, F.lit(0))
    return reviews.agg(est.cast("double").alias("keys_estimate"))


def approx_threshold(reviews: DataFrame, key: str = "cuisine", rsd: float = DEFAULT_RSD) -> DataFrame:
    """One row: the exact review count and the estimated mean reviews per key."""
    has_null = F.max(F.when(F.col(key).isNull(), F.lit(1)).otherwise(F.lit(0)))
    est = F.approx_count_distinct(key, rsd) + F.coalesce(has_null, F.lit(0))
    return reviews.agg(F.count(F.lit(1)).alias("total_reviews"), est.alias("_keys")).select(
        "total_reviews",
        F.try_divide(F.col("total_reviews").cast("double"), F.col("_keys").cast("double")).alias("threshold_estimate"),
    )
