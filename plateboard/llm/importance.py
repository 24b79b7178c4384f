"""Draws the documents that look most like a target text collection, by importance resampling.

The features of a text are its runs of one to three words, each counted in the bucket that
its CRC-32 names.  Where the target uses a bucket more than the documents do, its features
gain weight.  Adding Gumbel noise to a document's weight and taking the highest scores draws
without replacement, in proportion to the weights.

The CRCs of many features are worked out together: features of equal length form the rows
of a byte matrix, and every column updates all of their CRCs at once.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateboard.llm.common import read_table, stored, text_batches
from plateboard.operators.ranking import global_rank

BUCKETS = 10_000
RUN_WORDS = 3
DRAW_PCT = 5
MIN_WORDS = 20
SEED = 42
#: Longer features are rare; each has its CRC taken by itself, since a matrix of them would cost a step per byte.
MATRIX_BYTES = 256

#: Each byte in lower case if it belongs to a word (a-z, 0-9 and all of non-ASCII characters), else a space.
WORD_BYTES = np.full(256, 0x20, np.uint8)
for _first, _last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    WORD_BYTES[_first : _last + 1] = np.arange(_first, _last + 1)
WORD_BYTES[0x41:0x5B] = np.arange(0x61, 0x7B)

CRC_STEPS = np.arange(256, dtype=np.uint32)
for _ in range(8):
    CRC_STEPS = np.where(CRC_STEPS & 1, (CRC_STEPS >> 1) ^ np.uint32(0xEDB88320), CRC_STEPS >> 1)


def crc32s(octets: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of the pieces of ``octets`` at ``start`` with ``length`` bytes each."""
    out = np.empty(len(start), np.uint32)
    order = np.argsort(length, kind="stable")
    sizes, first = np.unique(length[order], return_index=True)
    for size, rows in zip(sizes.tolist(), np.split(order, first[1:]), strict=True):
        if size > MATRIX_BYTES:
            out[rows] = [zlib.crc32(octets[at : at + size]) for at in start[rows].tolist()]
            continue
        matrix = np.lib.stride_tricks.sliding_window_view(octets, size)[start[rows]]
        crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
        for column in np.ascontiguousarray(matrix.T):
            crc = CRC_STEPS[(crc ^ column) & 0xFF] ^ (crc >> 8)
        out[rows] = ~crc
    return out


def _numbered(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each value's number among the distinct ones, and one place of every distinct value."""
    number = values.dictionary_encode().indices.to_numpy().astype(np.int64)
    place = np.zeros(int(number.max(initial=-1)) + 1, np.int64)
    place[number] = np.arange(len(number))
    return number, place


def feature_buckets(texts: list[str], buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """The number of words in each text, and the buckets of the features that begin at each word.

    The second result has a row for each run length and a column for each word of all texts;
    where a text ends before the run does, it holds -1.
    """
    raw = np.frombuffer("\n".join([*texts, ""]).encode(), np.uint8)
    letters = WORD_BYTES[raw]
    in_word = letters != 0x20
    after_word = np.zeros(len(raw), bool)
    after_word[1:] = in_word[:-1] & ~in_word[1:]
    ends = np.cumsum(np.fromiter((len(t.encode()) + 1 for t in texts), np.int64, len(texts)))
    words = np.diff(np.searchsorted(np.flatnonzero(after_word), ends), prepend=0)

    octets = letters[in_word | after_word]  # all words, a single space after each
    stop = np.flatnonzero(octets == 0x20)
    start = np.concatenate(([0], stop + 1))[: len(stop)]
    found = np.full((RUN_WORDS, len(stop)), -1, np.int64)
    if not len(stop):
        return words, found
    left = np.repeat(np.cumsum(words), words) - np.arange(len(stop))  # words from here to the end of the text
    offsets = np.append(start, len(octets)).astype(np.int32)
    number, place = _numbered(pa.Array.from_buffers(pa.binary(), len(stop), [None, pa.py_buffer(offsets), pa.py_buffer(octets)]))
    word, at = number, np.arange(len(stop))
    for run in range(RUN_WORDS):
        if run:
            whole = left[at] > run
            at, number = at[whole], number[whole]
            number, place = _numbered(pa.array(number * len(stop) + word[at + run]))
            place = at[place]
        found[run, at] = (crc32s(octets, start[place], stop[place + run] - start[place]) % buckets)[number]
    return words, found


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows of ``texts`` (``text``) fall into each bucket; a task sends one row of counts."""

    def counts(batches):
        held = np.zeros(buckets, np.int64)
        for _, some in text_batches(batches):
            found = feature_buckets(some, buckets)[1]
            held += np.bincount(found[found >= 0], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array([held], pa.list_(pa.int64()))], ["counts"])

    each = texts.select("text").mapInArrow(counts, "counts array<long>").select(F.posexplode("counts"))
    total = np.zeros(buckets, np.int64)
    for r in each.groupBy("pos").agg(F.sum("col").alias("n")).collect():
        total[r.pos] = r.n
    return total


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature in each bucket adds to a weight: 1000 times the logarithm of how much more the target uses it."""
    buckets = len(documents)
    ratio = (target + 1.0) * (documents.sum() + float(buckets)) / ((documents + 1.0) * (target.sum() + float(buckets)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def gumbel_noise(doc_id: Column | str, seed: int) -> Column:
    """1000 times a Gumbel draw that the document's id and ``seed`` decide."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def importance_ranks(docs: DataFrame, target: DataFrame, draw_pct: int = DRAW_PCT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    Of the documents with at least ``min_words`` words, ``draw_pct`` percent (rounded down) are drawn:
    the highest scores, ties to the smaller doc_id, a missing one last.  The others have no rank.
    ``target`` has a column ``text``.  Null and empty texts have no features and weigh nothing;
    repeated rows each count.  An empty target leaves weights that favour rare buckets.
    """
    gains = np.append(bucket_gains(bucket_counts(docs), bucket_counts(target)), 0)  # -1, no feature, adds nothing

    def rows(batches):
        for some, texts in text_batches(batches):
            words, found = feature_buckets(texts)
            sums = np.concatenate(([0], np.cumsum(gains[found].sum(axis=0))))
            stop = np.cumsum(words)
            features = sum(np.maximum(words - run, 0) for run in range(RUN_WORDS))
            new = {"n_words": words, "n_features": features, "weight": sums[stop] - sums[stop - words]}
            out = some.drop_columns(["text"])
            for name, values in new.items():
                out = out.append_column(name, pa.array(values, pa.int64()))
            yield out

    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    weighed = keyed.mapInArrow(rows, "doc_id long, text_key long, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed)), "importance_scores")
    takes_part = F.col("n_words") >= min_words
    drawn = scored.where(takes_part).count() * draw_pct // 100
    ranked = global_rank(scored, [takes_part.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()])
    rank = F.when(takes_part & (F.col("rank") <= drawn), F.col("rank"))
    return ranked.select("doc_id", "text_key", "n_features", "weight", "score", rank.alias("rank"))


def drawn_documents(docs: DataFrame, target: DataFrame, **settings: int) -> DataFrame:
    """The rows of ``docs`` that :func:`importance_ranks` draws, with all their columns.

    Rows equal in doc_id and text have equal scores: once one of them is drawn, all are returned.
    """
    drawn = importance_ranks(docs, target, **settings).where("rank is not null").select("doc_id", "text_key").distinct()
    packed = docs.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("key"))
    same = packed["id"].eqNullSafe(drawn["doc_id"]) & (packed["key"] == drawn["text_key"])
    return packed.join(drawn, same, "left_semi").select("document.*")


def document_importance(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document looks like the benchmark texts, and which documents a draw takes."""
    ranks = importance_ranks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return ranks.select("doc_id", "n_features", "weight", "score", "rank")
