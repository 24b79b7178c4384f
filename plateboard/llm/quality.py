"""Document quality by regularised quadratic discriminant analysis of text statistics."""

from __future__ import annotations

import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateboard.llm.common import read_table, schema_with, stored, text_batches

#: Documents scored below this are rejected.
MIN_SCORE = 0.3
#: Share of each class covariance that is replaced by its own diagonal, and by the diagonal over both classes.
DIAGONAL_SHARE, POOLED_SHARE = 0.1, 0.05
FOLDS = 5

UPPER, DIGITS = string.ascii_uppercase.encode(), string.digits.encode()
SENTENCE_MARKS = b".,;:?'\"()-"
SYMBOLS = bytes(b for b in string.punctuation.encode() if b not in SENTENCE_MARKS)
FEATURES = (
    "words", "word_length", "length_spread", "distinct_words", "top_word", "repeated_pairs", "repeated_lines",
    "upper_case", "digits", "symbols", "symbol_words", "sentence_marks",
)


def statistics(text: str) -> list[float]:
    """FEATURES of a text: counts as logarithms and shares as square roots, which makes them nearer to normal."""
    octets = text.encode()
    words = octets.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, letters = len(words), sum(map(len, words))
    counts, lengths = Counter(words), np.fromiter(map(len, words), np.int64, n)
    lines = octets.split(b"\n")
    share_of = lambda marks: 1 - len(octets.translate(None, marks)) / len(octets)
    pairs = len(set(zip(words, words[1:], strict=False)))
    shares = [
        max(counts.values()) / n, 1 - pairs / (n - 1) if n > 1 else 0.0, 1 - len(set(lines)) / len(lines),
        share_of(UPPER), share_of(DIGITS), share_of(SYMBOLS),
        sum(c for w, c in counts.items() if w[-1] in SYMBOLS) / n, share_of(SENTENCE_MARKS),
    ]
    return [np.log1p(n), np.log(letters / n), np.log1p(lengths.std()), np.log1p(len(counts)) / np.log1p(n), *np.sqrt(shares)]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with ``statistics`` (array of double, see FEATURES); null texts count as empty."""
    rest = [c for c in docs.columns if c not in ("text", "statistics")]

    def rows(batches):
        for some, texts in text_batches(batches):
            found = pa.array([statistics(t) for t in texts], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(some.column(c) for c in rest), found], [*rest, "statistics"])

    return docs.select(*rest, "text").mapInArrow(rows, schema_with(docs.select(rest), "statistics array<double>"))


class QuadraticDiscriminant:
    """Two normal densities over the statistics; the score is the probability of class 1."""

    def __init__(self, count: np.ndarray, total: np.ndarray, products: np.ndarray):
        """From each class's number of rows, sums and sums of products."""
        count = np.maximum(np.asarray(count, dtype=float), 1)
        self.means = total / count[:, None]
        spread = products / count[:, None, None] - self.means[:, :, None] * self.means[:, None, :]
        pooled = np.diag(np.einsum("k,kii->i", count / count.sum(), spread) + 1e-4)
        mixed = [(1 - DIAGONAL_SHARE - POOLED_SHARE) * s + DIAGONAL_SHARE * np.diag(np.diag(s)) + POOLED_SHARE * pooled for s in spread]
        factors = [np.linalg.cholesky(m) for m in mixed]
        self.whiten = [np.linalg.inv(f) for f in factors]
        self.offset = [np.log(c / count.sum()) - np.log(np.diag(f)).sum() for c, f in zip(count, factors, strict=True)]

    def score(self, statistics: np.ndarray) -> np.ndarray:
        density = [
            offset - (((statistics - mean) @ whiten.T) ** 2).sum(axis=1) / 2
            for mean, whiten, offset in zip(self.means, self.whiten, self.offset, strict=True)
        ]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def fit(labelled: DataFrame) -> QuadraticDiscriminant | None:
    """Fit on all rows of ``labelled`` (``statistics``, ``quality`` 0 or 1); None if a class has no rows.

    Each task sends one row of sums per class, so the data stay where they are.
    """
    p = len(FEATURES)

    def sums(batches):
        held = np.zeros((2, 1 + p + p * p))
        for batch in batches:
            x = np.array(batch.column("statistics").to_pylist(), dtype=float).reshape(-1, p)
            y = batch.column("quality").to_numpy()
            for k in (0, 1):
                own = x[y == k]
                held[k] += np.concatenate(([len(own)], own.sum(axis=0), (own.T @ own).ravel()))
        yield pa.RecordBatch.from_arrays([pa.array([0, 1], pa.int32()), pa.array(held.tolist(), pa.list_(pa.float64()))], ["quality", "sums"])

    parts = labelled.select("statistics", "quality").mapInArrow(sums, "quality int, sums array<double>")
    each = parts.select("quality", F.posexplode("sums")).groupBy("quality", "pos").agg(F.sum("col").alias("total")).collect()
    totals = np.zeros((2, 1 + p + p * p))
    for r in each:
        totals[r.quality, r.pos] = r.total
    if not totals[:, 0].all():
        return None
    return QuadraticDiscriminant(totals[:, 0], totals[:, 1 : 1 + p], totals[:, 1 + p :].reshape(2, p, p))


def held_out(doc_id: Column | str) -> Column:
    """True for the fold of documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def learnt(known: DataFrame, labels: DataFrame) -> QuadraticDiscriminant | None:
    """Fit on the documents of ``known`` (``doc_id``, ``statistics``) outside the held-out fold that ``labels`` marks 0 or 1."""
    marks = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).where("quality in (0, 1)").distinct()
    return fit(known.select("doc_id", "statistics").where(~held_out("doc_id")).join(marks, "doc_id"))


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with ``score``: how likely the text is of quality 1, from 0 to 1.

    Learns from the documents outside the held-out fold that ``labels`` (``doc_id``,
    ``quality``) marks 0 or 1; a document with several labels counts for each distinct
    one.  Only the text sets a score.  Empty and null texts have statistics of zero and are scored
    by them.  Without labels of both classes every score is 1.
    """
    known = stored(with_statistics(docs.drop("score")), "text_statistics")
    model = learnt(known, labels)

    def rows(batches):
        for batch in batches:
            x = np.array(batch.column("statistics").to_pylist(), dtype=float).reshape(-1, len(FEATURES))
            yield batch.drop_columns(["statistics"]).append_column("score", pa.array(model.score(x) if model else np.ones(len(x))))

    return known.mapInArrow(rows, schema_with(known.drop("statistics"), "score double"))


def good_documents(docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``min_score``, see :func:`scored`; with all their columns, unchanged.

    The texts are read twice, to learn and to filter, but never leave their tasks.  Null texts
    are judged as empty ones, repeated rows each for themselves.
    """
    # Stored, since learning in the same tasks would need a second Python worker in each.
    model = learnt(stored(with_statistics(docs.select("doc_id", "text")), "text_statistics"), labels)

    def rows(batches):
        for some, texts in text_batches(batches):
            x = np.array([statistics(t) for t in texts]).reshape(-1, len(FEATURES))
            yield some.filter(pa.array(model.score(x) >= min_score)) if model else some

    return docs.mapInArrow(rows, docs.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether it passes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return scored(docs, read_table(spark, folder, "labels")).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= MIN_SCORE).cast("int").alias("predicted")
    )
