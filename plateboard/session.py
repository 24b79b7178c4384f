"""A SparkSession configured for the leaderboard jobs.

On a cluster, use the session the platform provides and make sure
``spark.checkpoint.dir`` names a shared folder; this helper is for local
runs and tests.  One of its settings is worth copying: checkpoints are removed
once no result uses them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def local_session(master: str = "local[*]", checkpoint_dir: str | None = None, shuffle_partitions: int = 8) -> SparkSession:
    builder = (
        SparkSession.builder.master(master)
        .appName("plateboard")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.enabled", "false")
    )
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
