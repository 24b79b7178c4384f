"""The typed review archive (one Parquet dataset of past reviews)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plateboard.operators.summary import scored


def read_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive; later projections prune the scan to the columns used."""
    return spark.read.parquet(path)


def project_reviews(reviews: DataFrame) -> DataFrame:
    """The three fields the leaderboard needs, one row per review, values unchanged."""
    return reviews.select("cuisine", "points", "evaluation")


def signed_scores(reviews: DataFrame, key: str = "cuisine") -> DataFrame:
    """Each review as a count of one, a 0/1 negative flag and its signed points."""
    return scored(reviews.select("review_id", key, "evaluation", "points"), key, scope=("review_id",))
