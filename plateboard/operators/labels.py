"""Labels that differ only by case, surrounding white space or Unicode form."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from plateboard.operators.storage import materialize

# The characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def folded(label: str) -> str:
    """What variants of a label share: trimmed, with full case folding, canonically decomposed."""
    decomposed = unicodedata.normalize("NFD", label.strip(WHITE_SPACE))
    return unicodedata.normalize("NFD", decomposed.casefold())


@F.pandas_udf(StringType())
def folded_label(labels: pd.Series) -> pd.Series:
    return labels.map(folded)


def label_variants(rows: DataFrame, label: str) -> DataFrame:
    """``label``, ``main_label`` and ``reviews`` (rows) of every label that has a variant; null is no label.

    The main label is the one with the most rows among its variants, on ties the
    first by code point.  Labels are counted first, so each is folded once.
    """
    counted = rows.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("reviews"))
    counted = materialize(counted.withColumn("_folded", folded_label(label)))
    groups = counted.groupBy("_folded").agg(
        F.min(F.struct(-F.col("reviews"), F.col(label).alias("main"))).alias("_first"), F.count(F.lit(1)).alias("_labels")
    )
    return counted.join(groups.where("_labels > 1"), "_folded").select(label, F.col("_first.main").alias("main_label"), "reviews")
