"""Deals documents into numbered shards by jump consistent hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateboard.llm.common import read_table, with_running_total

SHARDS = 24


def jump_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key (Lamping and Veach, "A Fast, Minimal Memory, Consistent Hash Algorithm").

    Each key walks up through the shard counts at which it would move; the last
    one below ``shards`` is its shard.  Appending a shard moves keys only into it.
    """
    state = keys.astype(np.uint64)
    shard = np.zeros(len(keys), dtype=np.int64)
    jump = np.zeros(len(keys), dtype=np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = jump[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
        jump[moving] = ((shard[moving] + 1) * (float(1 << 31) / draw)).astype(np.int64)
        moving = moving[jump[moving] < shards]
    return shard.astype(np.int32)


def shard_of(key: Column | str, shards: int) -> Column:
    """Column expression: the shard (int, from 0) of a key of any type; equal keys, null too, share a shard."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @F.pandas_udf("int")
    def jump(hashes: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for h in hashes:
            yield pd.Series(jump_shards(h.to_numpy(dtype=np.int64).view(np.uint64), shards))

    return jump(F.xxhash64(key))


def shard_documents(docs: DataFrame, key: str, shards: int, order: list[str] | None = None) -> DataFrame:
    """All rows of ``docs`` with ``shard`` (int) and ``slot`` (long, gapless from 0 within the shard).

    Key and shard count alone decide the shard.  Slots follow a repeatable
    pseudorandom order of the ``order`` columns (default: the key).  Existing
    columns named ``shard`` or ``slot`` are replaced.  Repeated rows each take a
    slot of their own; an empty table gives an empty table.
    """
    sort = {f"order_{i}": F.col(f"`{c}`") for i, c in enumerate(order or [key])}
    packed = docs.select(shard_of(F.col(f"`{key}`"), shards).alias("shard"), *(c.alias(n) for n, c in sort.items()), F.struct("*").alias("document"))
    placed = with_running_total(packed, "shard", [*sort], None, "slot")
    kept = [F.col("document").getField(c).alias(c) for c in docs.columns if c not in ("shard", "slot")]
    return placed.select(*kept, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder of Parquet files per shard, rows in slot order within each file."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, and the shard it would have with one shard more."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = shard_documents(docs, "doc_id", SHARDS, ["doc_id", "size", "text_crc32"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        shard_of("doc_id", SHARDS + 1).alias("grown_shard"),
    )
