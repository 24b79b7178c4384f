"""Near-duplicate documents by SimHash fingerprints, linked with BK-trees.

Trees over all fingerprints would have to be copied to every task and would grow
with the corpus.  Instead the 64 bits are cut into ``max_distance + 2`` blocks: two
fingerprints within the distance agree on at least two whole blocks, so it is
enough to build one small tree for each pair of blocks and value they hold.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateboard.llm.common import put_back, read_table, set_aside, stored, text_batches
from plateboard.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
#: Trees hold at most this many fingerprints; larger groups are linked through their shared neighbours.
TREE_SIZE = 1_000
ALL_BITS = (1 << 64) - 1


def fingerprint(text: str, shingle_words: int) -> int:
    """The SimHash of a text's word shingles: a bit is set when over half of the shingle hashes set it."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    stops = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), stops, strict=False)), np.uint64, len(stops))
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        octets = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``fingerprint`` (the 64 bits as a long) of every row.

    Null and blank texts have fingerprint zero.
    """

    def rows(batches):
        for some, texts in text_batches(batches):
            bits = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([some.column("doc_id"), some.column("text_key"), pa.array(bits)], ["doc_id", "text_key", "fingerprint"])

    keyed = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return keyed.mapInArrow(rows, "doc_id long, text_key long, fingerprint long")


class BKTree:
    """Fingerprints under parents at a known Hamming distance; a search follows only edges within the radius."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def near(self, value: int, radius: int) -> list[int]:
        """Positions of the stored fingerprints within ``radius`` bits of ``value``."""
        found, open_nodes = [], [0] if self.values else []
        while open_nodes:
            node = open_nodes.pop()
            distance = (value ^ self.values[node]).bit_count()
            if distance <= radius:
                found.append(node)
            open_nodes += [child for edge, child in self.children[node].items() if abs(edge - distance) <= radius]
        return found

    def add(self, value: int) -> None:
        node, new = 0, len(self.values)
        self.values.append(value)
        self.children.append({})
        while new:
            distance = (value ^ self.values[node]).bit_count()
            if distance not in self.children[node]:
                self.children[node][distance] = new
                return
            node = self.children[node][distance]


def tree_links(members: list[int], radius: int) -> list[tuple[int, int]]:
    """Links within ``radius`` bits that connect ``members`` as far as all such links would; fewer than members."""
    tree, group, links = BKTree(), [], []

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    for i, member in enumerate(members):
        group.append(i)
        for j in tree.near(member & ALL_BITS, radius):
            if top(i) != top(j):
                group[top(j)] = top(i)
                links.append((member, members[j]))
        tree.add(member & ALL_BITS)
    return links


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def fingerprint_links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct values of ``fingerprint`` within ``max_distance`` bits."""
    if max_distance % 2:
        raise ValueError("max_distance must be even")
    cuts = [round(64 * i / (max_distance + 2)) for i in range(max_distance + 3)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:], strict=False)]
    masks = [_signed(a | b) for a, b in combinations(blocks, 2)]
    shards = F.explode(F.array(*[
        F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)
    ]))
    keyed = distinct.select("fingerprint", shards.alias("shard")).select("fingerprint", "shard.*")
    sizes = keyed.groupBy("blocks", "bits").agg(F.count("*").alias("size")).where("size > 1")
    shared = keyed.join(sizes, ["blocks", "bits"])

    tree = F.udf(lambda members: tree_links(members, max_distance), "array<struct<a: long, b: long>>")
    by_tree = (
        shared.where(F.col("size") <= TREE_SIZE).groupBy("blocks", "bits").agg(F.collect_list("fingerprint").alias("members"))
        .select(F.inline(tree("members")))
    )
    # Two values within the distance have a common neighbour at half of it; few values surround any one neighbour.
    flips = [_signed(sum(1 << b for b in bits)) for n in range(max_distance // 2 + 1) for bits in combinations(range(64), n)]
    around = F.explode(F.transform(F.array(*map(F.lit, flips)), lambda flip: F.col("fingerprint").bitwiseXOR(flip)))
    crowded = shared.where(F.col("size") > TREE_SIZE).select("fingerprint").distinct()
    by_neighbour = (
        crowded.select("fingerprint", around.alias("neighbour")).groupBy("neighbour")
        .agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)
        .select(F.explode("members").alias("a"), F.array_min("members").alias("b"))
    )
    return by_tree.union(by_neighbour.where("a != b"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_key``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest doc_id reachable over fingerprints at most
    ``max_distance`` bits apart; it is null only where no reachable row has a doc_id.
    Documents without words have fingerprint zero and are linked like any other.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = marked.select("fingerprint").distinct()
    nodes = connected_components(fingerprint_links(distinct, max_distance)).withColumnRenamed("node", "fingerprint")
    firsts = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    grouped = firsts.join(nodes, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "text_key", "fingerprint", "component", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, the one with the smallest doc_id, unchanged.

    Of rows with the same doc_id in a group, the one with the smallest text hash stays;
    a repeated row stays once.  A null doc_id is chosen only if its group has no other.
    Null and empty texts form one group with all other texts without words.
    """
    groups = near_duplicates(docs, shingle_words, max_distance)
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("text_key"))
    kept = groups.groupBy("component").agg(F.min(order).alias("k")).select(
        F.coalesce(F.col("k.doc_id").cast("string"), F.lit("")).alias("_id"), F.col("k.text_key").alias("_text")
    )
    aside = set_aside(docs, "doc_id", "text")
    return first_rows(aside).join(kept, ["_id", "_text"], "left_semi").select(put_back(aside, docs.columns))


def first_rows(docs: DataFrame) -> DataFrame:
    """``docs`` without repeats of the same doc_id and text, with both as non-null keys ``_id`` and ``_text``."""
    keyed = docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).withColumn("_text", F.xxhash64("text"))
    again = F.row_number().over(Window.partitionBy("_id", "_text").orderBy("_id"))
    return keyed.withColumn("_again", again).where("_again = 1").drop("_again")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest doc_id of its group of near duplicates."""
    groups = near_duplicates(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
