"""Helpers shared by the corpus operators: stored intermediates, word splitting, running totals."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plateboard.operators.storage import fresh_dir

#: Words are runs of anything but ASCII white space; ``bytes.split()`` cuts at the same places.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Parts that each group is cut into when its rows are numbered, so that a huge group spreads over many tasks.
NUMBERING_PARTS = 1024
#: Groups with over one in this many of all rows are joined without moving their rows.
HOT_SHARE = 1000
#: Texts are worked on together until their characters add up to this.
BATCH_CHARS = 2_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def schema_with(df: DataFrame, more: str) -> StructType:
    """The schema of ``df`` followed by the columns that ``more`` declares."""
    return StructType([*df.schema.fields, *StructType.fromDDL(more).fields])


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage: what follows reads the files, also after an executor is lost.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_running_total(df: DataFrame, group: str, order: list[str], weight: str | None, name: str) -> DataFrame:
    """Add ``name``: the sum of ``weight`` (None: the number of rows) over the rows before this one in its group.

    The order within a group is pseudorandom but repeatable: rows are dealt into
    parts by a hash of the ``order`` columns and sorted by those columns within a
    part.  Only one small total per part is summed over a whole group, so no task
    holds a whole group.  Null is a group of its own; rows equal in all ``order``
    columns follow each other in any order.
    """
    w = F.lit(1).cast("long") if weight is None else F.col(weight).cast("long")
    parted = df.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(NUMBERING_PARTS))).withColumn("_weight", w)
    before = Window.partitionBy("_g").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        parted.groupBy(F.col(group).alias("_g"), F.col("_part").alias("_p"))
        .agg(F.sum("_weight").alias("_sum"))
        .select("_g", "_p", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base"))
    )
    within = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        parted.withColumn("_within", F.coalesce(F.sum("_weight").over(within), F.lit(0)))
        .join(totals, F.col(group).eqNullSafe(F.col("_g")) & (F.col("_part") == F.col("_p")))
        .withColumn(name, F.col("_base") + F.col("_within"))
        .drop("_part", "_weight", "_within", "_g", "_p", "_base")
    )


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with the columns ``used``, as far as it has them; all others wait in a struct column ``others``.

    Operators that add helper columns can so never meet a column of the caller's with the same name.
    """
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*(c for c in docs.columns if c in used), F.struct(*(rest or [F.lit(0)])).alias("others"))


def put_back(aside: DataFrame, columns: list[str]) -> list[Column]:
    """The ``columns`` that a table had before it became ``aside`` (see :func:`set_aside`), to select from what came of it."""
    return [F.col(c) if c in aside.columns and c != "others" else F.col("others").getField(c).alias(c) for c in columns]


def with_group(rows: DataFrame, groups: DataFrame, *key: str) -> DataFrame:
    """``rows`` joined with ``groups``, which has one row for each value of the columns ``key`` and the number of its rows as ``group_size``.

    A group with over one in HOT_SHARE of all rows would fill one task; there are fewer than
    HOT_SHARE of them, so they are broadcast and their rows stay where they are.  ``rows`` and
    ``groups`` are read twice and should be stored.  Null keys join nothing.
    """
    total = groups.agg(F.sum("group_size")).first()[0] or 0
    is_hot = F.col("group_size") * HOT_SHARE > total
    hot = F.broadcast(groups.where(is_hot))
    others = rows.join(hot.select(*key), [*key], "left_anti").join(groups.where(~is_hot), [*key])
    return rows.join(hot, [*key]).unionByName(others)


def text_batches(batches: Iterable[pa.RecordBatch], chars: int = BATCH_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut record batches so that the column ``text`` (null: empty) holds about ``chars`` characters at a time."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            floor = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, floor + chars, "right")))
            some = batch.slice(start, stop - start)
            yield some, [t or "" for t in some.column("text").to_pylist()]
            start = stop


class PieceCache:
    """The ids of distinct pieces of text, so that frequent ones are encoded once.

    Holds about ``limit`` bytes at most, beside what one call needs; pieces over
    LONGEST_KEPT bytes, which hardly recur, are forgotten after each call.
    """

    LONGEST_KEPT = 64
    #: Bytes that Python needs for an entry beside its contents.
    ENTRY_BYTES = 170

    def __init__(self, encode: Callable[[list[bytes]], Iterable[bytes]], limit: int = 64_000_000):
        self.encode, self.limit, self.known, self.held = encode, limit, {}, 0

    def ids(self, octets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces of ``octets`` that begin at ``starts``, one after another, and how many each piece has."""
        offsets = np.append(starts, len(octets)).astype(np.int32)
        coded = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(octets)]).dictionary_encode()
        pieces, which = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        new = [p for p in pieces if p not in self.known]
        self.known.update(zip(new, self.encode(new), strict=True))
        found = [self.known[p] for p in pieces]
        self._forget(new, pieces)

        flat = np.frombuffer(b"".join(found), "<u4")
        size = np.fromiter(map(len, found), np.int64, len(found)) // 4
        count = size[which]
        shift = (np.cumsum(size) - size)[which] - (np.cumsum(count) - count)
        return flat[np.repeat(shift, count) + np.arange(int(count.sum()))], count

    def _forget(self, new: list[bytes], pieces: list[bytes]) -> None:
        cost = lambda p: len(p) + len(self.known[p]) + self.ENTRY_BYTES
        for piece in new:
            if len(piece) > self.LONGEST_KEPT:
                del self.known[piece]
            else:
                self.held += cost(piece)
        if self.held > self.limit:
            self.known = {p: self.known[p] for p in pieces if p in self.known}
            self.held = sum(map(cost, self.known))
            if self.held > self.limit:
                self.known, self.held = {}, 0
