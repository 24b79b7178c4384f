"""Exact duplicates by a stream that remembers every text it has met.

A registry is a folder that two streaming queries keep up to date.  The first gives every
new document a digest of its normalised text.  The second counts documents by digest in
keyed state on disk, which never expires: the digest, the document that stays and where its
text lies.  A later run over a grown table reads only the new files.

Equal digests are taken for equal texts only after the bytes were compared: a digest that
stands for more than one text does not decide, its documents are grouped by their whole texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from plateboard.llm.common import read_table, stored, with_group
from plateboard.operators.storage import fresh_dir

STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # else every partition reserves disk for its logs
}
#: A document's order in its group (a missing doc_id comes last) and the place of its text.
PLACE = "no_id boolean, doc_id long, file string, row long"
DIGESTS = f"digest string, {PLACE}"
CHANGES = f"digest string, first struct<{PLACE}>, group_size long, batch_id long"


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def normalised_texts(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with each run of ASCII white space as one space and null as empty, and each row's place."""
    flat = F.coalesce("text", F.lit(""))
    for mark in "\t\n\v\f\r":
        flat = F.replace(flat, F.lit(mark), F.lit(" "))
    placed = docs.select(
        F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").cast("long").alias("doc_id"),
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"), flat.alias("flat"),
    )
    text = F.when(F.col("flat").contains("  "), F.regexp_replace("flat", " {2,}", " ")).otherwise(F.col("flat"))
    return placed.withColumn("text", text).drop("flat")


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started inside keep their state in RocksDB; the session's own settings return afterwards."""
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _catch_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all files that have arrived since the last run, then stop."""
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def register_texts(spark: SparkSession, path: str, schema: StructType, registry: str, digest: Callable[[Column], Column] = sha256) -> None:
    """Bring the folder ``registry`` up to date with the Parquet files that ``path`` (a folder or a pattern) now holds.

    ``schema`` declares ``doc_id`` and ``text``.  A run that was cut off goes on where it stopped.
    """
    texts = normalised_texts(spark.readStream.schema(schema).parquet(path))
    digests = texts.select(digest(F.col("text")).alias("digest"), "no_id", "doc_id", "file", "row")
    _catch_up(digests.writeStream.format("parquet").option("path", f"{registry}/digests"), f"{registry}/progress/digests")

    def keep_changes(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{registry}/groups/batch_id={batch_id}")

    groups = spark.readStream.schema(DIGESTS).parquet(f"{registry}/digests").groupBy("digest").agg(
        F.min(F.struct("no_id", "doc_id", "file", "row")).alias("first"), F.count("*").alias("group_size")
    )
    with state_on_disk(spark):
        _catch_up(groups.writeStream.outputMode("update").foreachBatch(keep_changes), f"{registry}/progress/groups")


def registered_groups(spark: SparkSession, registry: str) -> DataFrame:
    """``digest``, ``first`` (the document that stays, and its place) and ``group_size`` as of the last run."""
    changes = spark.read.schema(CHANGES).parquet(f"{registry}/groups")
    latest = F.max_by(F.struct("first", "group_size"), "batch_id").alias("latest")
    return changes.groupBy("digest").agg(latest).select("digest", "latest.*")


def exact_duplicates(spark: SparkSession, path: str, schema: StructType, registry: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Register the documents at ``path`` and return one row for each: which document of its group stays.

    Columns: ``doc_id``, ``digest``, ``keep_id``, ``group_size``, ``kept``, and ``keep_file`` and ``keep_row``,
    where the text that stays lies.  Texts are equal when they are after :func:`normalised_texts`; the
    smallest doc_id stays, a missing one only if its group has no other.  Of rows that share that
    doc_id one stays.  An empty table gives no rows; other columns are not read.
    """
    register_texts(spark, path, schema, registry, digest)
    groups = stored(registered_groups(spark, registry), "text_groups")
    rows = spark.read.schema(DIGESTS).parquet(f"{registry}/digests")
    texts = normalised_texts(spark.read.schema(schema).parquet(path)).withColumn("digest", digest(F.col("text")))

    # Copies shrink to one row per task before they move, so a large group fills no task.
    distinct = texts.select("digest", "text").distinct()
    clashing = stored(distinct.groupBy("digest").count().where("count > 1").select("digest"), "clashing_digests")
    grouped = with_group(rows.join(clashing, "digest", "left_anti"), groups, "digest")

    apart = stored(texts.join(clashing, "digest", "left_semi"), "clashing_texts")
    by_text = apart.groupBy("text").agg(F.min(F.struct("no_id", "doc_id", "file", "row")).alias("first"), F.count("*").alias("group_size"))
    return grouped.unionByName(with_group(apart, by_text, "text").drop("text")).select(
        "doc_id", "digest", F.col("first.doc_id").alias("keep_id"), "group_size",
        ((F.col("file") == F.col("first.file")) & (F.col("row") == F.col("first.row"))).alias("kept"),
        F.col("first.file").alias("keep_file"), F.col("first.row").alias("keep_row"),
    )


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the first one with the same text and how many there are."""
    schema = read_table(spark, folder, "documents").select("doc_id", "text").schema
    # Streams take a folder or a pattern; the braces make a pattern that only this table matches, folder or single file.
    found = exact_duplicates(spark, f"{folder}/{{documents.parquet}}", schema, fresh_dir(spark, "text_registry"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"), "keep_file", "keep_row")
