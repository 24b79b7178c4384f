"""Result sinks: console preview and JSON-lines text output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def preview(df: DataFrame, n: int = 10, order_by: str | None = "rank") -> DataFrame:
    """Print the first ``n`` rows untruncated and return exactly the rows printed.

    At most ``n`` rows reach the driver: the cut is a top-``n`` on the
    executors, so the preview costs the same on any input size.
    """
    top = df.orderBy(order_by).limit(n) if order_by else df.limit(n)
    rows = top.collect()
    shown = df.sparkSession.createDataFrame(rows, schema=df.schema)
    shown.show(n, truncate=False)
    return shown


def write_json_lines(df: DataFrame, path: str, order_by: str | None = "rank") -> None:
    """Write ``df`` as JSON-lines text, replacing only the folder ``path``.

    Null values are written as JSON null rather than left out, and text is
    written as UTF-8, so every row reads back unchanged.
    """
    out = df.orderBy(order_by) if order_by else df
    out.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_json_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSON-lines text written by :func:`write_json_lines` with a declared schema."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
