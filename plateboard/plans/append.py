"""Loads the feed into the typed review archive, each review once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateboard.plans.feed import store_parsed
from plateboard.plans.tables import table_path
from plateboard.sources.archive import read_reviews
from plateboard.sources.feed import file_ticks, read_lines, read_manifest, with_tick
from plateboard.sources.ingest import line_field, parse_lines, restaurant_id, utc_time


def typed_reviews(lines: DataFrame) -> DataFrame:
    """Feed lines parsed into the archive's columns; lines without a usable id, restaurant or posting time are invalid."""
    in_place = "restaurant.place"
    place = F.struct(*[line_field(f"{in_place}.{part}").alias(part) for part in ("city", "area", "zip")])
    fields = {
        "review_id": line_field("review_id", "bigint"),
        "restaurant_id": restaurant_id(),
        "posted_at": utc_time(line_field("posted_at")),
        "reviewer": line_field("reviewer"),
        "comment": line_field("comment"),
        "tags": line_field("tags", "array<string>"),
        "place": F.when(F.expr(f"schema_of_variant(variant_get(_v, '$[0].{in_place}'))").startswith("OBJECT"), place),
    }
    return parse_lines(lines, fields=fields, required=("review_id", "restaurant_id", "posted_at"))


def append_feed(spark: SparkSession, tables_dir: str, archive_dir: str, work_dir: str) -> DataFrame:
    """Append the feed's reviews that the archive at ``archive_dir`` lacks; return the rows added.

    Reviews are told apart by ``review_id``; of several lines with the same one the
    first delivered counts.  Old files of the archive are not touched.  A run that
    failed while appending can simply be repeated: it adds what is still missing.
    Lines that cannot be loaded stay under ``work_dir/parsed`` with file, line and reason.
    """
    archive = read_reviews(spark, archive_dir)
    reviews, _ = store_parsed(typed_reviews(read_lines(spark, table_path(tables_dir, "review_lines"))), work_dir)
    delivered = with_tick(reviews, file_ticks(read_manifest(spark, table_path(tables_dir, "feed_files"))))
    new = delivered.join(archive.select("review_id"), "review_id", "left_anti")
    first = new.groupBy("review_id").agg(
        F.min_by(F.struct(*[c for c in archive.columns if c != "review_id"]), F.struct("tick", "file_name", "line_no")).alias("r")
    )
    rows = first.select("review_id", "r.*").select(archive.columns)
    rows.write.parquet(f"{work_dir}/added")
    added = spark.read.schema(rows.schema).parquet(f"{work_dir}/added")
    added.write.mode("append").parquet(archive_dir)
    return added
