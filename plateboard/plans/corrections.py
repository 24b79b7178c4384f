"""Restates daily leaderboards that late reviews have made wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateboard.functions.scoring import DEFAULT_LIMIT_PCT, DEFAULT_TOP_K, utc_date
from plateboard.operators.leaderboard import RESULT_MEASURES, rank_summary
from plateboard.operators.storage import materialize
from plateboard.operators.summary import EXACT, key_summary, totals


def restated_boards(reviews: DataFrame, added: DataFrame, limit_pct: float = DEFAULT_LIMIT_PCT, k: int = DEFAULT_TOP_K) -> tuple[DataFrame, DataFrame]:
    """The days that got late reviews, and their boards anew.

    ``reviews`` is the archive with ``added`` in it.  Only days that had reviews before count;
    others had no board to correct.  The archive is read for the time span of ``added`` alone.
    """
    late = materialize(added.groupBy(utc_date("posted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("late"), F.min("posted_at").alias("first"), F.max("posted_at").alias("last")))
    span = late.agg(F.min("first").alias("first"), F.max("last").alias("last"), F.min("day").alias("day")).first()
    if span["day"] is None:
        in_span = reviews.limit(0)
    else:
        day = F.expr("interval 1 day")
        in_span = reviews.where(F.col("posted_at").between(F.lit(span["first"]) - day, F.lit(span["last"]) + day))
    of_days = in_span.withColumn("day", utc_date("posted_at")).join(late.select("day"), "day", "left_semi")
    summary = materialize(key_summary(of_days, "cuisine", ("day",)))
    days = materialize(totals(summary, ("day",)).join(late, "day").where("total_reviews > late").select("day"))
    return days, rank_summary(summary.join(days, "day", "left_semi"), "cuisine", ("day",), EXACT, limit_pct, k)


def board_corrections(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per day and cuisine that is on one board only or whose numbers or rank differ; null is a cuisine.

    ``old_rank`` is null where the cuisine enters, all other numbers where it leaves.
    """
    values = F.struct(*RESULT_MEASURES)
    both = old.select("day", "cuisine", values.alias("old"), F.lit(None).cast(new.select(values.alias("v")).schema["v"].dataType).alias("new"))
    both = both.union(new.select("day", "cuisine", F.lit(None).cast(both.schema["old"].dataType), values))
    pairs = both.groupBy("day", "cuisine").agg(F.max("old").alias("old"), F.max("new").alias("new")).where("not (old <=> new)")
    return pairs.select("day", "cuisine", F.col("old.rank").alias("old_rank"), *[f"new.{m}" for m in ("rank", "reviews", "neg_reviews", "net_points", "avg_points")])


def restate_daily_boards(reviews: DataFrame, added: DataFrame, boards_dir: str, restated_dir: str) -> DataFrame:
    """Write the daily boards at ``boards_dir`` with those of corrected days replaced to ``restated_dir``; return the corrections.

    Boards hold a few rows a day, so the new version is written whole and the old one stays
    as it is: readers change over at once, and a failed run is simply repeated.
    """
    boards = reviews.sparkSession.read.parquet(boards_dir)
    days, new = restated_boards(reviews, added)
    new = materialize(new)
    boards.join(days, "day", "left_anti").unionByName(new).write.mode("overwrite").parquet(restated_dir)
    return board_corrections(boards.join(days, "day", "left_semi"), new)
