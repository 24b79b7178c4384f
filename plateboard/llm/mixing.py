"""Mixes sources to target weights by drawing fixed-length blocks of words.

The documents of a source, in a repeatable pseudorandom order, form one stream of
words that is cut into blocks.  Every output shard draws how many blocks it takes
from each source; the draws of a source are numbered through all shards, and a
pseudorandom permutation of its blocks says which block each number stands for.
A source is so used up once before any of its blocks is taken again.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from plateboard.llm.common import WORD_PATTERN, put_back, read_table, set_aside, with_running_total

BLOCK_WORDS = 128
OUTPUT_SHARDS = 64
#: Weights of the sources in code point order, null last, repeating.
WEIGHTS = (5, 2, 1)
#: The mix takes this share of all words, and no source more often than MAX_EPOCHS times.
MIX_SHARE = 1.5
MAX_EPOCHS = 2.0
SEED = 20_240_601
RUN = 100_000
WORD = re.compile(WORD_PATTERN)


def targets(sizes: list[int], weights: list[float], total: float, max_epochs: float) -> list[float]:
    """Share ``total`` by weight; what exceeds ``max_epochs`` times a source's size goes to the others by weight."""
    caps = np.array(sizes, dtype=float) * max_epochs
    weights, out, free = np.array(weights, dtype=float), np.zeros(len(sizes)), np.ones(len(sizes), dtype=bool)
    while free.any():
        left = total - out[~free].sum()
        out[free] = left * weights[free] / weights[free].sum()
        over = free & (out > caps)
        if not over.any():
            break
        out[over], free = caps[over], free & ~over
    return out.tolist()


def draw_counts(slots: list[int], shards: int, seed: int) -> np.ndarray:
    """Blocks that each shard (row) takes from each source (column): multinomial draws that add up to ``slots``.

    Each shard draws from what earlier ones left, so shards are near equal in size and the last takes the rest.
    """
    rng, left, out = np.random.default_rng(seed), np.array(slots, dtype=np.int64), []
    for shards_left in range(shards, 0, -1):
        size = -(-int(left.sum()) // shards_left)
        counts = left.copy() if shards_left == 1 else np.zeros_like(left)
        while (short := size - int(counts.sum())) > 0:  # what a source could not give is drawn from the others
            rest = left - counts
            counts += np.minimum(rng.multinomial(short, rest / rest.sum()), rest)
        out.append(counts)
        left = left - counts
    return np.array(out)


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Each index below ``size`` mapped one to one to another below ``size``, by a Feistel network under ``key``."""
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2)).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    out, walking = index.astype(np.uint64), np.arange(len(index))
    while len(walking):  # values beyond the size walk on until they fall below it
        h, m = half[walking], low[walking]
        left, right = out[walking] >> h, out[walking] & m
        for turn in range(1, 5):
            mixed = (right + key[walking].astype(np.uint64) + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        out[walking] = (left << h) | right
        walking = walking[out[walking] >= size[walking].astype(np.uint64)]
    return out.astype(np.int64)


@F.pandas_udf(LongType())
def permuted_index(index: pd.Series, size: pd.Series, key: pd.Series) -> pd.Series:
    return pd.Series(permuted(index.to_numpy(), size.to_numpy(), key.to_numpy()))


@F.pandas_udf(ArrayType(StringType()))
def passages_at(text: pd.Series, first: pd.Series, count: pd.Series) -> pd.Series:
    """The passages that cover ``count`` words from each ``first`` word, cut from the text as it is; neighbours form one passage."""

    def one(t, starts, counts):
        if t is None:
            return None
        spans, runs = [m.span() for m in WORD.finditer(t)], []
        for start, stop in zip(starts.tolist(), (starts + counts).tolist(), strict=True):
            if runs and runs[-1][1] == start:
                runs[-1][1] = stop
            else:
                runs.append([start, stop])
        return [t[spans[start][0] : spans[stop - 1][1]] for start, stop in runs]

    return pd.Series([one(*row) for row in zip(text, first, count, strict=True)], dtype=object)


def word_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def placed_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` (words), ``text_key`` and ``start``: the document's place in its source's stream."""
    sized = docs.select(F.col("doc_id").cast("long"), "source", F.xxhash64("text").alias("text_key"), word_count("text").alias("size"))
    return with_running_total(sized, "source", ["doc_id", "text_key"], "size", "start")


def source_plan(sizes: DataFrame) -> DataFrame:
    """One row per source: its number, size, target, blocks and the slots that the mix draws from it.

    ``sizes`` has ``source`` and ``source_size``.  The list of sources passes through Spark's driver.
    """
    rows = sorted(((r.source, int(r.source_size)) for r in sizes.collect()), key=lambda r: (r[0] is None, (r[0] or "").encode()))
    weights = [WEIGHTS[i % len(WEIGHTS)] for i in range(len(rows))]
    wanted = targets([n for _, n in rows], weights, MIX_SHARE * sum(n for _, n in rows), MAX_EPOCHS)
    plan = []
    for number, ((source, size), target) in enumerate(zip(rows, wanted, strict=True)):
        blocks = -(-size // BLOCK_WORDS)
        slots = min(round(target * blocks / size), int(MAX_EPOCHS * blocks)) if size else 0
        plan.append((source, number, size, float(target), blocks, slots))
    return sizes.sparkSession.createDataFrame(plan, "source string, number int, source_size long, target double, blocks long, slots long")


def drawn_blocks(plan: DataFrame) -> DataFrame:
    """The mix: ``shard``, ``slot`` (place in the source's draws), ``number`` (source), ``epoch`` and ``block``."""
    rows = plan.select("number", "blocks", "slots").collect()
    counts = draw_counts([r.slots for r in rows], OUTPUT_SHARDS, SEED)
    firsts = np.cumsum(counts, axis=0) - counts
    drawn = [
        (shard, r.number, r.blocks, int(firsts[shard, i]), int(counts[shard, i]))
        for shard in range(OUTPUT_SHARDS) for i, r in enumerate(rows) if counts[shard, i]
    ]
    runs = plan.sparkSession.createDataFrame(drawn, "shard int, number int, blocks long, first long, count long").select(
        "shard", "number", "blocks", (F.col("first") + F.col("count")).alias("stop"),
        F.explode(F.sequence("first", F.expr("first + count - 1"), F.lit(RUN).cast("long"))).alias("run"),
    )
    slots = runs.repartition("shard", "number", "run").select(
        "shard", "number", "blocks", F.explode(F.sequence("run", F.least(F.col("run") + RUN, "stop") - 1)).alias("slot")
    )
    block = permuted_index(F.col("slot") % F.col("blocks"), F.col("blocks"), F.xxhash64("number", F.lit(SEED)))
    return slots.select("shard", "slot", "number", F.expr("slot div blocks").alias("epoch"), block.alias("block"))


def mixed_pieces(placed: DataFrame, plan: DataFrame) -> DataFrame:
    """The mix in words of documents: each drawn block joined, by its index, with the pieces of documents in it.

    A piece has the document's ``number`` (source) and ``start``, its first word ``from_word`` and its ``words``.
    """
    size = F.lit(BLOCK_WORDS)
    blocks = placed.where("size > 0").join(plan.select("source", "number"), placed["source"].eqNullSafe(plan["source"])).select(
        "number", "start", "size", "doc_id", "text_key",
        F.explode(F.sequence(F.expr(f"start div {BLOCK_WORDS}"), F.expr(f"(start + size - 1) div {BLOCK_WORDS}"))).alias("block"),
    )
    begin, end = F.greatest(F.col("block") * size, "start"), F.least((F.col("block") + 1) * size, F.col("start") + F.col("size"))
    pieces = blocks.select("number", "block", "start", "size", "doc_id", "text_key", (begin - F.col("start")).alias("from_word"), (end - begin).alias("words"))
    # The draws come from a short list, so Spark would take them for small enough to broadcast.
    return drawn_blocks(plan).hint("merge").join(pieces, ["number", "block"])


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents, with the columns of ``docs``.

    For each epoch in which any of a document's blocks was drawn there is a row with the
    whole text, or one for each unbroken passage drawn, cut from the text as it is.
    ``n_chars``, where present, follows the text.  Null texts and others without words
    take no part; repeated rows each take part.
    """
    placed = placed_documents(docs)
    plan = source_plan(placed.groupBy("source").agg(F.sum("size").alias("source_size")))
    drawn = mixed_pieces(placed, plan).groupBy("number", "start", "epoch").agg(
        F.first("doc_id").alias("doc_id"), F.first("text_key").alias("_text"), F.first("size").alias("_size"),
        F.sum("words").alias("_words"), F.sort_array(F.collect_list(F.struct("from_word", "words"))).alias("_pieces"),
    ).select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id"), "_text", "_size", "_words", "_pieces")
    aside = set_aside(docs, "doc_id", "text", "source", "n_chars")
    keyed = aside.withColumn("_id", F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).withColumn("_text", F.xxhash64("text"))
    once = keyed.withColumn("_n", F.row_number().over(Window.partitionBy("_id", "_text").orderBy("_id"))).where("_n = 1")
    partly = F.when(F.col("_words") != F.col("_size"), F.col("text"))
    passages = passages_at(partly, F.col("_pieces.from_word"), F.col("_pieces.words"))
    mixed = once.join(drawn, ["_id", "_text"]).withColumn("text", F.explode(F.coalesce(passages, F.array("text"))))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(put_back(aside, docs.columns))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    placed = placed_documents(read_table(spark, folder, "documents"))
    plan = source_plan(placed.groupBy("source").agg(F.sum("size").alias("source_size")))
    taken = mixed_pieces(placed, plan).groupBy("number", F.col("start").alias("_start")).agg(F.sum("words").alias("taken"))
    sources = plan.select("source", "number", "source_size", "target")
    return (
        placed.join(sources, placed["source"].eqNullSafe(sources["source"])).drop("source")
        .withColumn("_at", F.when(F.col("size") > 0, F.col("start"))).withColumnRenamed("number", "_number")
        .join(taken, (F.col("_number") == F.col("number")) & (F.col("_at") == F.col("_start")), "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    )
