"""Where jobs keep the files they write: checkpoints, state and results.

On a cluster these must live on the shared file system named by the
session's ``spark.checkpoint.dir``; nothing is written to a machine-local
temporary folder.  Each run takes a fresh sub-folder, so runs never clean up
each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on the cluster's shared file system"
        )
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there.

    Used for small intermediate results (one row per key) that a plan needs
    twice, such as a summary and the totals derived from it: the input is
    scanned once, the lineage is cut, and a lost executor costs a re-read
    of the checkpoint instead of a rescan of the input.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint(eager=True)
