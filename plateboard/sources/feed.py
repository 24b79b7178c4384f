"""The live feed: delivered JSON-lines files and their manifest.

``review_lines`` holds one row per line of a delivered file (``file_name``,
``line_no``, ``value``); ``feed_files`` is the manifest that lists every
delivered file with the tick (micro-batch slot) it arrived in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def file_ticks(manifest: DataFrame) -> DataFrame:
    """``file_name -> tick`` for the join that places each line in its tick."""
    return manifest.select("file_name", F.col("tick").cast("long").alias("tick"))


def with_tick(lines: DataFrame, ticks: DataFrame) -> DataFrame:
    """Each line with the tick of its file (``ticks`` from :func:`file_ticks`); lines of unlisted files are dropped."""
    return lines.join(ticks, "file_name", "inner")


def with_known_tick(lines: DataFrame, ticks: DataFrame) -> DataFrame:
    """Like :func:`with_tick`, but a line of an unlisted file fails the job, so that a stream batch is tried again."""
    missing = F.raise_error(F.concat(F.lit("file not in the manifest: "), "file_name")).cast("long")
    return lines.join(ticks, "file_name", "left").withColumn("tick", F.coalesce("tick", missing))


def max_tick(manifest: DataFrame) -> DataFrame:
    """One row: the largest tick of the manifest (ticks run from 0 up to it)."""
    return manifest.agg(F.max(F.col("tick").cast("long")).alias("max_tick"))
