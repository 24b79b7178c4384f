"""Turns the documents table into token ids for training: filter, remove repeats, mix, encode.

Every stage takes the documents its predecessor kept, as ``stage(spark, docs, folder)``,
and returns a DataFrame; ``folder`` holds the tables beside the documents (``labels``).
All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateboard.llm import mixing, quality, sentencepiece_codec, simhash, substring_dedup
from plateboard.llm.common import put_back, read_table, set_aside, stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier rejects."""
    return quality.good_documents(docs, read_table(spark, folder, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes passages that stand in an earlier document, and documents of which nothing is left.

    Texts without such passages stay as they are; of others the words left are joined by single spaces.
    """
    aside = set_aside(docs, "doc_id", "text", "n_chars")
    found = substring_dedup.remove_repeats(aside).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    out = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        out = out.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType))
    return out.select(put_back(aside, docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes from each source as many words as its weight asks for, repeating documents where needed."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as SentencePiece ids."""
    return sentencepiece_codec.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; each result is written before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "corpus")
    return STAGES[-1][1](spark, docs, folder)
