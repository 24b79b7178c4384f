"""Toxicity severity by cumulative-link ordinal regression on words.

A document's severity grade exceeds threshold k with probability
``sigmoid(weights . features - threshold k)``: one set of weights for all ordered
thresholds.  The expected severity is the sum of these probabilities.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateboard.llm.common import read_table, schema_with, stored, text_batches

#: Labelled documents that the model is fitted on.
FIT_DOCUMENTS = 20_000
#: Features kept: the ones that go most strongly with toxic or with other documents, by the chi-squared statistic.
KEPT_FEATURES, MIN_STRENGTH = 4_096, 20.0
MIN_DOCUMENTS = 3
STEM_LETTERS = 5
STEPS, RATE, PENALTY = 1_500, 0.3, 2e-5
WORD = re.compile(r"\w+")


def text_features(text: str) -> Counter:
    """How often each word occurs, and each beginning of longer words (marked with a star)."""
    words = Counter(WORD.findall(text.lower()))
    stems = Counter()
    for word, n in words.items():
        if len(word) > STEM_LETTERS:
            stems[word[:STEM_LETTERS] + "*"] += n
    return words + stems


HITS = pa.schema([("columns", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64()))])


class OrdinalRegression:
    """Weights by feature and ascending thresholds between the grades 0, 1 and up."""

    def __init__(self, features: list[str], rows: list[list[int]], counts: list[list[int]], grades: np.ndarray):
        """``rows`` and ``counts`` say which features each document has, and how often."""
        self.column = {f: i for i, f in enumerate(features)}
        at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        column = np.array([c for r in rows for c in r], dtype=np.int64)
        value = 1 + np.log(np.array([n for r in counts for n in r], dtype=float))
        above = grades[:, None] > np.arange(grades.max())[None, :]
        share = above.mean(axis=0)
        weights, thresholds = np.zeros(len(features)), np.log((1 - share) / share)
        seen = [np.full_like(weights, 1e-8), np.full_like(thresholds, 1e-8)]
        for _ in range(STEPS):
            level = np.bincount(at, weights[column] * value, len(rows))
            chance = _sigmoid(level[:, None] - thresholds[None, :])
            # Each grade's probability is the difference of two neighbouring chances.
            edges = np.hstack((np.ones((len(rows), 1)), chance, np.zeros((len(rows), 1))))
            own = np.arange(len(rows))
            likely = np.maximum(edges[own, grades] - edges[own, grades + 1], 1e-12)
            slope = edges * (1 - edges)
            upward = (slope[own, grades] - slope[own, grades + 1]) / likely
            by_threshold = np.zeros_like(edges)
            by_threshold[own, grades] -= slope[own, grades] / likely
            by_threshold[own, grades + 1] += slope[own, grades + 1] / likely
            gains = [
                np.bincount(column, upward[at] * value, len(features)) / len(rows) - PENALTY * weights,
                by_threshold[:, 1:-1].mean(axis=0),
            ]
            for total, gain in zip(seen, gains, strict=True):
                total += gain**2
            weights += RATE * gains[0] / np.sqrt(seen[0])
            thresholds = np.maximum.accumulate(thresholds + RATE * gains[1] / np.sqrt(seen[1]))
        self.weights, self.thresholds = weights.tolist(), thresholds

    def chances(self, texts: list[str]) -> np.ndarray:
        """For each text, the probability that its grade exceeds each threshold."""
        levels = []
        for text in texts:
            found = text_features(text)
            levels.append(sum(self.weights[self.column[f]] * (1 + np.log(found[f])) for f in sorted(found.keys() & self.column.keys())))
        return _sigmoid(np.array(levels, dtype=float)[:, None] - self.thresholds[None, :])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit(docs: DataFrame, labels: DataFrame) -> OrdinalRegression | None:
    """Fit on up to FIT_DOCUMENTS labelled documents, chosen by a hash of their ids.

    ``labels`` (``doc_id``, ``toxic``) tell toxic documents (1) from others (0).  Toxic ones are
    graded by how often words occur in them that are rare elsewhere: 1 up to the median
    number of times, 2 above it.  None if either class is missing.
    """
    chosen = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").distinct()
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(FIT_DOCUMENTS))

    def rows(batches):
        for some, texts in text_batches(batches):
            found = [text_features(t) for t in texts]
            columns = [some.column("toxic"), pa.array(map(list, found), pa.list_(pa.string())), pa.array([list(f.values()) for f in found], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["toxic", "features", "counts"])

    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select(F.col("toxic").cast("int"), "text")
    sample = stored(sample.mapInArrow(rows, "toxic int, features array<string>, counts array<long>"), "toxicity_sample")
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    each = sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other")
    ).where(F.col("toxic") + F.col("other") >= MIN_DOCUMENTS)
    n, seen = sizes[0] + sizes[1], F.col("toxic") + F.col("other")
    gap = F.col("toxic") / sizes[1] - F.col("other") / sizes[0]
    each = each.withColumn("strength", n * sizes[0] * sizes[1] * gap * gap / (seen * F.greatest(n - seen, F.lit(1))))
    top = each.where(F.col("strength") >= MIN_STRENGTH).orderBy(F.desc("strength"), "feature").limit(KEPT_FEATURES).collect()
    if not top:
        return None
    column = {r.feature: i for i, r in enumerate(top)}

    def hits(batches):
        for batch in batches:
            found = []
            for features, counts in zip(batch.column("features").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                pairs = [(column[f], n) for f, n in zip(features, counts, strict=True) if f in column]
                found.append({"columns": [c for c, _ in pairs], "counts": [n for _, n in pairs]})
            rows = pa.RecordBatch.from_pylist(found, HITS)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *rows.columns], ["toxic", *HITS.names])

    found = sample.mapInArrow(hits, "toxic int, columns array<int>, counts array<long>").toArrow().to_pylist()
    toxic = np.array([r["toxic"] for r in found])
    telling = {i for i, r in enumerate(top) if r.toxic / sizes[1] > 20 * r.other / sizes[0]}
    insults = np.array([sum(n for c, n in zip(r["columns"], r["counts"], strict=True) if c in telling) for r in found])
    grades = toxic + (toxic * (insults > np.median(insults[toxic == 1]))).astype(int)
    return OrdinalRegression(list(column), [r["columns"] for r in found], [r["counts"] for r in found], grades)


def graded(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with ``severity`` (expected grade), ``grade`` (most thresholds likely passed) and ``toxic``.

    Null texts count as empty.  Without labels of both classes, or without any word in
    enough documents, every grade is 0.  Existing columns with the new names are replaced.
    """
    model = fit(docs, labels)
    new = ["severity", "grade", "toxic"]
    rest = [c for c in docs.columns if c not in ("text", *new)]

    def rows(batches):
        for some, texts in text_batches(batches):
            chances = model.chances(texts) if model else np.zeros((len(texts), 1))
            grade = (chances >= 0.5).sum(axis=1)
            columns = [pa.array(chances.sum(axis=1)), pa.array(grade.astype(np.int32)), pa.array(grade > 0)]
            yield pa.RecordBatch.from_arrays([*(some.column(c) for c in rest), *columns], [*rest, *new])

    schema = schema_with(docs.select(rest), "severity double, grade int, toxic boolean")
    return docs.select(*rest, "text").mapInArrow(rows, schema)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The expected toxicity severity and the grade of every document."""
    return graded(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "labels"))
