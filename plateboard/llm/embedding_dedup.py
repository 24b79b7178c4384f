"""Near-duplicate embeddings: random-hyperplane hashing, exact cosines, connected components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateboard.llm.common import read_table, stored
from plateboard.llm.components import connected_components
from plateboard.llm.vectors import matrix, sorted_groups, usable

MIN_COSINE = 0.98
#: With 20 tables of 14 bits, a pair at cosine 0.98 shares no bucket in one case of about 5,000.
TABLES, BITS = 20, 14
#: Vectors compared at a time; larger buckets are compared block by block.
BLOCK = 512
SEED = 11


def bucket_codes(vectors: np.ndarray) -> np.ndarray:
    """For each vector and table, the signs of its products with that table's random hyperplanes, as a number."""
    planes = np.random.default_rng([SEED, vectors.shape[1]]).standard_normal((vectors.shape[1], TABLES * BITS))
    signs = (vectors @ planes > 0).reshape(len(vectors), TABLES, BITS)
    return (signs @ (1 << np.arange(BITS))).astype(np.int32)


def _links(group: pa.Table, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that are near enough and share no bucket in an earlier table.

    In a pair of different blocks, only rows of different blocks are compared.
    """
    unit = matrix(group["vector"])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = np.triu(unit @ unit.T >= min_cosine, 1)
    block = group["block"].to_numpy()
    if block.min() != block.max():
        near &= block[:, None] != block[None, :]
    a, b = np.nonzero(near)
    codes, table = matrix(group["codes"]), group["table"][0].as_py()
    for earlier in range(table):
        fresh = codes[a, earlier] != codes[b, earlier]
        a, b = a[fresh], b[fresh]
    return a, b


def _least_linked(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row the first row that it is linked with, directly or through others."""
    least = np.arange(size)
    while True:
        low, new = np.minimum(least[a], least[b]), least.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        if (new == least).all():
            return least
        least = new


def _compared(marked: DataFrame, min_cosine: float) -> DataFrame:
    """``node``, ``links`` (vectors found near it) and ``other`` (a node of its component), in parts to be summed."""
    keyed = marked.select("node", "label", "dim", F.posexplode("codes").alias("table", "code"))
    bucket = ["label", "dim", "table", "code"]
    sizes = keyed.groupBy(*bucket).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.count("*").alias("size")).where("size > 1")
    spread = keyed.join(sizes, bucket).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    pairs = spread.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))).select(
        "node", "table", "block", F.xxhash64(*bucket, F.least("block", "other"), F.greatest("block", "other")).alias("pair")
    )
    rows = pairs.join(marked.select("node", "vector", "codes", "copies"), "node").repartition("pair").sortWithinPartitions("pair")

    def compare(batches):
        for group in sorted_groups(batches, "pair"):
            a, b = _links(group, min_cosine)
            if len(a):
                node, copies = group["node"].to_numpy(), group["copies"].to_numpy()
                links = np.bincount(a, copies[b], len(node)) + np.bincount(b, copies[a], len(node))
                found = np.flatnonzero(links)
                other = node[_least_linked(len(node), a, b)[found]]
                yield pa.RecordBatch.from_arrays([pa.array(node[found]), pa.array(links[found].astype(np.int64)), pa.array(other)], ["node", "links", "other"])

    return rows.mapInArrow(compare, "node long, links long, other long")


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per row of ``vectors`` (``vec_id``, ``embedding``, ``label``): its links and its component.

    Vectors are linked when their labels are equal and not null and their cosine is at
    least ``min_cosine``.  Equal vectors are compared once and counted as often as they
    occur.  ``n_links`` counts the other rows linked directly, ``component_id`` is the
    smallest vec_id reachable, and ``kept`` marks the rows that bear it.  Null, zero and
    non-finite vectors and those without a label stand alone.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label"), F.col("embedding").cast("array<double>").alias("vector"))
    joined = usable("vector") & F.col("label").isNotNull()
    classes = rows.where(joined).groupBy("label", "vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    classes = stored(classes.select(F.monotonically_increasing_id().alias("node"), "*"), "vector_classes")

    def mark(batches):
        for batch in batches:
            sizes = np.array([len(v) for v in batch.column("vector")])
            for dim in np.unique(sizes):
                some = batch.filter(pa.array(sizes == dim))
                codes = pa.array(list(bucket_codes(matrix(some.column("vector")))), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array([dim] * len(some), pa.int32()), codes], [*some.schema.names, "dim", "codes"])

    marked = classes.select("node", "label", "vector", "copies").mapInArrow(
        mark, f"node long, label {vectors.schema['label'].dataType.simpleString()}, vector array<double>, copies long, dim int, codes array<int>"
    )
    found = stored(_compared(stored(marked, "vector_codes"), min_cosine), "vector_links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    named = (
        classes.join(components, "node", "left").join(links, "node", "left")
        .withColumn("component", F.coalesce("component", "node")).withColumn("links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
    )
    names = named.groupBy("component").agg(F.min("first").alias("least"))
    named = named.join(names, "component").select(F.col("label").alias("_label"), F.col("vector").alias("_vector"), "links", "least")
    matched = rows.withColumn("_own", F.when(joined, F.col("vector"))).join(
        named, (F.col("label") == F.col("_label")) & (F.col("_own") == F.col("_vector")), "left"
    )
    component = F.coalesce("least", "vec_id")
    return matched.select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding among those with its label."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
