"""How five document filters interact: what each removes in every order they could run in.

Documents are counted by the set of filters they fail, a bit mask.  All orders are then
worked out on those counts, so the texts are read once however many orders there are.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateboard.llm.common import read_table, stored, text_batches, with_group

MIN_WORDS = 200
#: A text fails with fewer distinct words, or more capitals (A-Z), than these percentages of its words and characters.
MIN_DISTINCT_PCT = 50
MAX_CAPITALS_PCT = 3
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MARKS = b"#$%&*|"
#: The bit of each filter in a mask: short, repetitive, capitals, marks, copy of an earlier document.
SHORT, REPETITIVE, CAPITALISED, MARKED, COPIED = 1, 2, 4, 8, 16

#: Every sequence of filters without repeats, longest 5, and what its last filter does to the documents of every mask.
#: The recursion runs over the 32 possible masks, not over counted ones, so it is the same size for any number of parts.
FILTER_STEPS = """
WITH RECURSIVE
  filters(letter, bit) AS (VALUES ('A', 1), ('B', 2), ('C', 4), ('D', 8), ('E', 16)),
  steps(mask, prefix, step, bit, applied) AS (
    SELECT CAST(id AS INT), '', 0, 0, 0 FROM range(32)
    UNION ALL
    SELECT mask, concat(prefix, letter), step + 1, filters.bit, applied | filters.bit
    FROM steps JOIN filters ON (applied & filters.bit) = 0
  )
SELECT mask, prefix, step,
  (mask & applied) = 0 AS kept,
  (mask & applied) = bit AS removed,
  (mask & bit) = bit AND (mask & applied) != bit AS redundant,
  mask = bit AS unique_fail
FROM steps WHERE step > 0
"""


def failed_filters(text: str) -> int:
    """The bits of the filters that ``text`` fails by itself."""
    octets = text.encode()
    words = octets.split()
    capitals = len(octets) - len(octets.translate(None, CAPITALS))
    return (
        SHORT * (len(words) < MIN_WORDS)
        | REPETITIVE * (100 * len(set(words)) < MIN_DISTINCT_PCT * len(words))
        | CAPITALISED * (100 * capitals > MAX_CAPITALS_PCT * len(text))
        | MARKED * (len(octets.translate(None, MARKS)) < len(octets))
    )


def with_failures(docs: DataFrame, part: str) -> DataFrame:
    """``doc_id``, ``part`` and ``mask`` (the filters it fails) of every row of ``docs``.

    Null texts count as empty, null parts as the empty string, and a null doc_id as larger than all others.
    """
    keyed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_key"), "text",
    )

    def rows(batches):
        for some, texts in text_batches(batches):
            yield some.drop_columns(["text"]).append_column("own", pa.array([failed_filters(t) for t in texts], pa.int32()))

    found = stored(keyed.mapInArrow(rows, "doc_id long, part string, text_key string, own int"), "filter_failures")
    groups = stored(found.groupBy("text_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("group_size")), "equal_texts")
    later = F.coalesce(F.col("doc_id") > F.col("first"), F.col("first").isNotNull())
    copied = F.when(later, COPIED).otherwise(0)
    return with_group(found, groups, "text_key").select("doc_id", "part", F.col("own").bitwiseOR(copied).alias("mask"))


def audit(docs: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """One row per part, order of the five filters and step: what that filter does there.

    Columns: ``part``, ``filter_order``, ``step`` and, counted within the part, ``kept``, ``removed``,
    ``redundant``, ``unique_fails``, ``good_lost``, ``toxic_lost`` and ``shapley`` (documents the filter
    removes, summed over all orders).  ``labels`` has ``doc_id``, ``quality`` and ``toxic``; documents without
    a label, or with null in it, count as neither good nor toxic.  An empty table gives no rows.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("bad")
    )
    counts = with_failures(docs, part).join(marks, "doc_id", "left").groupBy("part", "mask").agg(
        F.count("*").alias("documents"), F.count_if("good").alias("good"), F.count_if("bad").alias("toxic")
    )
    counted = lambda column, flag: F.sum(F.when(F.col(flag), F.col(column)).otherwise(0)).cast("long")
    steps = stored(docs.sparkSession.sql(FILTER_STEPS), "filter_steps")
    by_prefix = stored(
        counts.join(steps, "mask").groupBy("part", "prefix").agg(
            counted("documents", "kept").alias("kept"), counted("documents", "removed").alias("removed"),
            counted("documents", "redundant").alias("redundant"), counted("documents", "unique_fail").alias("unique_fails"),
            counted("good", "removed").alias("good_lost"), counted("toxic", "removed").alias("toxic_lost"),
        ), "filter_effects",
    )
    orders = steps.where("step = 5").select(F.col("prefix").alias("filter_order")).distinct().select(
        "filter_order", F.explode(F.sequence(F.lit(1), F.lit(5))).alias("step")
    ).withColumn("prefix", F.expr("left(filter_order, step)"))
    letter = F.expr("right(prefix, 1)").alias("letter")
    each = by_prefix.join(orders, "prefix").withColumn("letter", letter)
    totals = each.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return each.join(totals, ["part", "letter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The effect of every filter in every order on the documents of each language."""
    return audit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), "lang")
