"""What a watermark delay costs: how many late reviews the hourly boards would drop, and how many boards that changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plateboard.functions.scoring import DEFAULT_LIMIT_PCT, DEFAULT_TOP_K
from plateboard.operators.leaderboard import rank_summary
from plateboard.operators.storage import fresh_dir, materialize
from plateboard.operators.summary import FLOOR, MEASURES, key_summary, resum
from plateboard.plans.feed import store_parsed
from plateboard.plans.tables import table_path
from plateboard.sources.feed import file_ticks, read_lines, read_manifest, with_tick
from plateboard.sources.ingest import line_field, parse_lines, utc_time

#: Delays to compare, in minutes: none to two days.
DELAYS = (0, 15, 30, 60, 120, 360, 720, 1440, 2880)

_MINUTE = 60_000_000
_HOUR = 60 * _MINUTE


def with_lateness(reviews: DataFrame) -> DataFrame:
    """Reviews (``tick``, ``posted_at``) with their hour and how late they are.

    ``behind`` is the time in microseconds from the end of the review's hour to the latest
    posting time of all earlier ticks: a watermark drops the review unless its delay is
    longer.  It is null in the first tick, which no watermark precedes.
    """
    posted = F.unix_micros("posted_at")
    hour = posted - F.pmod(posted, F.lit(_HOUR))
    # one row a tick, so ordering them in a single task is safe
    before = Window.orderBy("tick").rowsBetween(Window.unboundedPreceding, -1)
    latest = reviews.groupBy("tick").agg(F.max(posted).alias("_max")).select("tick", F.max("_max").over(before).alias("_latest"))
    placed = reviews.join(latest, "tick").withColumn("window_start", F.timestamp_micros(hour))
    return placed.withColumn("behind", F.col("_latest") - (hour + F.lit(_HOUR))).drop("_latest")


def delay_costs(reviews: DataFrame, delays: Sequence[int] = DELAYS, limit_pct: float = DEFAULT_LIMIT_PCT, k: int = DEFAULT_TOP_K) -> DataFrame:
    """For each delay in minutes: reviews kept and dropped, and the hours whose board over the kept reviews differs.

    The reviews are summed up once, by hour, cuisine and the shortest delay that keeps them;
    all delays are judged from those sums.  Without reviews every number is 0.
    """
    ordered = sorted(set(delays))
    delay_list = F.array(*[F.lit(d).cast("long") for d in ordered])
    keeping = F.filter(delay_list, lambda d: F.col("behind").isNull() | (d * F.lit(_MINUTE) > F.col("behind")))
    # null where no delay of the list is long enough
    sums = materialize(key_summary(with_lateness(reviews).withColumn("needs", F.array_min(keeping)), "cuisine", ("window_start", "needs")))

    kept_by = F.filter(delay_list, lambda d: d >= F.col("needs"))
    kept = sums.select(F.explode(kept_by).alias("delay_minutes"), "window_start", "cuisine", *MEASURES)
    scope = ("delay_minutes", "window_start")
    boards = rank_summary(materialize(resum(kept, "cuisine", scope)), "cuisine", scope, FLOOR, limit_pct, k)
    full = rank_summary(resum(sums, "cuisine", ("window_start",)), "cuisine", ("window_start",), FLOOR, limit_pct, k)
    full = full.withColumn("delay_minutes", F.explode(delay_list))

    # a row on both boards occurs twice
    same = ("cuisine", "rank", *MEASURES)
    differing = boards.select(*scope, *same).union(full.select(*scope, *same)).groupBy(*scope, *same).count().where("count = 1")
    changed = differing.groupBy("delay_minutes").agg(F.countDistinct("window_start").alias("changed_windows"))

    counts = sums.withColumn("delay_minutes", F.explode(delay_list)).groupBy("delay_minutes").agg(
        F.sum(F.when(F.col("needs") <= F.col("delay_minutes"), F.col("reviews"))).alias("kept"), F.sum("reviews").alias("total")
    )
    rows = reviews.sparkSession.range(1).select(F.explode(delay_list).alias("delay_minutes"))
    joined = rows.join(counts, "delay_minutes", "left").join(changed, "delay_minutes", "left").na.fill(0)
    return joined.select("delay_minutes", "kept", (F.col("total") - F.col("kept")).alias("dropped"), "changed_windows")


def late_data_cost(spark: SparkSession, tables_dir: str, delays: Sequence[int] = DELAYS) -> DataFrame:
    """What each watermark delay would have cost the hourly boards of posting time over the whole feed."""
    parsed = parse_lines(read_lines(spark, table_path(tables_dir, "review_lines")), fields={"posted_at": utc_time(line_field("posted_at"))})
    reviews, _ = store_parsed(parsed, fresh_dir(spark, "late_data_cost"))
    placed = with_tick(reviews.where(F.col("posted_at").isNotNull()), file_ticks(read_manifest(spark, table_path(tables_dir, "feed_files"))))
    return delay_costs(placed, delays)
