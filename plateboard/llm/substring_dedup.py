"""Removes passages that already stand in an earlier document, found by seed and extend.

A window is ``min_words`` consecutive words.  Its seed is the smallest hash among the
runs of SEED_WORDS words in it (winnowing), so equal windows have equal seeds, and
neighbouring windows mostly share theirs.  The windows around one seed form a stretch
of text.  Stretches that are equal as a whole are settled at once.  Where stretches of
several documents share a seed but differ, the match is extended from the seed in both
directions as far as whole windows agree.  Settled windows that touch join up to the
longest repeated passages of a document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateboard.llm.common import put_back, read_table, schema_with, set_aside, stored, text_batches, with_group

MIN_WORDS = 50
SEED_WORDS = 24
BASE = 0x9E3779B97F4A7C15
#: Stands for a missing doc_id: later than every other.
LAST = (1 << 63) - 1


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, one after another, and the place where each text starts (and the end)."""
    words = [t.encode().split() for t in texts]
    starts = np.concatenate(([0], np.cumsum([len(w) for w in words]))).astype(np.int64)
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(w) for ws in words for w in ws), np.uint64, int(starts[-1])), starts


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


class RangeHashes:
    """Hashes of any ranges of a word sequence, from running sums of a polynomial modulo 2**64."""

    def __init__(self, hashes: np.ndarray):
        powers, self.undo, self.sums = (np.ones(len(hashes) + 1, dtype=np.uint64) for _ in range(3))
        np.cumprod(np.full(len(hashes), BASE, dtype=np.uint64), out=powers[1:])
        np.cumprod(np.full(len(hashes), pow(BASE, -1, 1 << 64), dtype=np.uint64), out=self.undo[1:])
        self.sums[0] = 0
        np.cumsum(hashes * powers[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[stop] - self.sums[start]) * self.undo[start])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    least, covered = values, 1
    while covered < width:
        step = min(covered, width - covered)
        least, covered = np.minimum(least[:-step], least[step:]), covered + step
    return least


def stretches(texts: list[str], min_words: int) -> tuple[np.ndarray, ...]:
    """The stretches of windows that share a seed: text number, seed, hash of all their words, first word, windows."""
    hashes, starts = word_hashes(texts)
    if len(hashes) < min_words:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.uint64, np.int64, np.int64))
    ranges, at = RangeHashes(hashes), np.arange(len(hashes) - min_words + 1)
    k = min(SEED_WORDS, min_words)
    runs = np.arange(len(hashes) - k + 1)
    seed = sliding_min(ranges.of(runs, runs + k), min_words - k + 1)
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    whole = text[at] == text[at + min_words - 1]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (seed[1:] != seed[:-1]) | (text[at[1:]] != text[at[:-1]]) | (whole[1:] != whole[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(at)))
    first, count = first[whole[first]], count[whole[first]]
    content = ranges.of(first, first + count + min_words - 1)
    return text[first], seed[first], content, first - starts[text[first]], count


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def _stretch_table(docs: DataFrame, min_words: int) -> DataFrame:
    names = ["doc_id", "text_key", "seed", "content", "first", "windows"]

    def rows(batches):
        for some, texts in text_batches(batches):
            text, seed, content, first, count = stretches(texts, min_words)
            ids = [some.column(c).take(pa.array(text)) for c in names[:2]]
            yield pa.RecordBatch.from_arrays([*ids, _signed(seed), _signed(content), pa.array(first), pa.array(count)], names)

    return docs.mapInArrow(rows, ", ".join(f"{n} long" for n in names))


def _extended(docs: DataFrame, firsts: DataFrame, min_words: int) -> DataFrame:
    """Windows with an earlier copy, in stretches that share their seed but not all their words.

    Returns ``seed``, ``content`` and ``places``: the windows of that stretch, counted from its start.
    """
    shared = firsts.groupBy("seed").agg(F.min("earliest.doc_id").alias("lo"), F.max("earliest.doc_id").alias("hi")).where("lo < hi")
    asked = firsts.join(shared.select("seed"), "seed").groupBy("earliest.doc_id", "earliest.text_key").agg(
        F.collect_list("seed").alias("seeds"), F.collect_list("content").alias("contents"),
        F.collect_list("earliest.first").alias("firsts"), F.collect_list("windows").alias("windows"),
    )
    names = ["seed", "content", "place", "window", "doc_id"]

    def windows(batches):
        for some, texts in text_batches(batches):
            hashes, starts = word_hashes(texts)
            ranges = RangeHashes(hashes)
            firsts, counts = (some.column(c) for c in ("firsts", "windows"))
            text = pc.list_parent_indices(firsts).to_numpy()
            count = counts.flatten().to_numpy()
            stretch = np.repeat(np.arange(len(count)), count)
            place = np.arange(len(stretch)) - np.repeat(np.cumsum(count) - count, count)
            start = (starts[text] + firsts.flatten().to_numpy())[stretch] + place
            seed, content = (some.column(c).flatten().take(pa.array(stretch)) for c in ("seeds", "contents"))
            doc_id = some.column("doc_id").take(pa.array(text[stretch]))
            yield pa.RecordBatch.from_arrays([seed, content, pa.array(place), _signed(ranges.of(start, start + min_words)), doc_id], names)

    found = docs.join(asked, ["doc_id", "text_key"]).mapInArrow(windows, ", ".join(f"{n} long" for n in names))
    found = stored(found, "repeat_windows")
    earliest = found.groupBy("seed", "window").agg(
        F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"), F.count("*").alias("group_size")
    ).where("lo < hi")
    return (
        with_group(found, stored(earliest, "shared_windows"), "seed", "window").where("doc_id > lo")
        .groupBy("seed", "content").agg(F.collect_set("place").alias("places"))
    )


def covered_words(n_words: int, starts: np.ndarray, min_words: int) -> np.ndarray:
    """Which of ``n_words`` words lie in a window that begins at one of ``starts``."""
    edges = np.zeros(n_words + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + min_words, -1)
    return np.cumsum(edges)[:-1] > 0


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept``: the words left, joined by single spaces.

    A word goes if a window of ``min_words`` words over it also stands in a document
    with a smaller doc_id, judged on the texts as given; repeats within a document or
    between rows of the same doc_id stay.  A null doc_id counts as larger than all others.
    Null texts have no words.  Columns of ``docs`` with these three names are replaced.
    """
    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    found = stored(_stretch_table(keyed, min_words), "repeat_seeds")
    firsts = found.groupBy("seed", "content").agg(
        F.min(F.struct("doc_id", "text_key", "first")).alias("earliest"), F.max("doc_id").alias("latest"), F.first("windows").alias("windows"), F.count("*").alias("group_size"),
    )
    verdicts = firsts.select("seed", "content", F.col("earliest.doc_id").alias("earliest"), "latest", "group_size").join(
        _extended(keyed, firsts, min_words), ["seed", "content"], "left"
    ).where("latest > earliest or places is not null")
    repeats = (
        with_group(found, stored(verdicts, "repeat_verdicts"), "seed", "content").where("doc_id > earliest or places is not null")
        .groupBy("doc_id", "text_key").agg(F.collect_list(F.struct(
            "first", F.when(F.col("doc_id") > F.col("earliest"), F.col("windows")).otherwise(0).alias("windows"),
            F.when(F.col("doc_id") == F.col("earliest"), F.col("places")).alias("places"),
        )).alias("_repeats"))
        .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "_repeats")
    )
    plain = docs.drop("n_words", "n_removed", "kept")
    aside = set_aside(plain, "doc_id", "text")
    joined = aside.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST))).withColumn("_key", F.xxhash64("text")).join(
        repeats, ["_id", "_key"], "left"
    )

    names = aside.columns

    def cut(batches):
        for some, texts in text_batches(batches):
            n_words, n_removed, kept = [], [], []
            for text, repeated in zip(texts, some.column("_repeats"), strict=True):
                words = text.encode().split()
                n_words.append(len(words))
                if repeated.is_valid:
                    parts = [
                        r["first"] + (np.arange(r["windows"]) if r["places"] is None else np.array(r["places"], dtype=np.int64))
                        for r in repeated.as_py()
                    ]
                    gone = covered_words(len(words), np.concatenate(parts), min_words)
                    words = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            columns = [some.column(c) for c in names]
            new = [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, *new], [*names, "n_words", "n_removed", "kept"])

    out = joined.mapInArrow(cut, schema_with(aside, "n_words long, n_removed long, kept string"))
    return out.select(*put_back(aside, plain.columns), "n_words", "n_removed", "kept")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document repeat passages of earlier ones, and a digest of the words left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
