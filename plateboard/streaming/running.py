"""All-time leaderboards: the archive's reviews and every tick of the feed so far, ranked anew after each tick."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateboard.operators.leaderboard import rank_summary
from plateboard.operators.storage import materialize
from plateboard.operators.summary import FLOOR, MEASURES, key_summary, resum
from plateboard.sources.feed import file_ticks
from plateboard.streaming.batches import (
    BatchHandler, Manifest, invalid_text_only, latest_tick, note_latest_tick, parsed_lines, reviews_of_batch, store_summary, stored_summaries,
    write_partitions, write_ranking,
)
from plateboard.streaming.source import folder_exists, partition_numbers

#: Stands for the archive, which is there before the first tick.
BEFORE_ALL = -1
TOTALS = "cuisine string, reviews long, neg_reviews long, net_points long, tick long"


@dataclass(frozen=True)
class RunningBoard:
    """The totals of all reviews up to each tick, kept beside the job's state, and the boards ranked from them."""

    manifest: Manifest
    state_dir: str
    output_dir: str
    limit_pct: float
    k: int | None
    show: bool
    #: Where each tick's changes of the board go; None: nowhere.
    changes_dir: str | None = None

    @property
    def totals_dir(self) -> str:
        return f"{self.state_dir}_totals"

    def start(self, archive: DataFrame) -> None:
        write_partitions(key_summary(archive).withColumn("tick", F.lit(BEFORE_ALL).cast("long")), self.totals_dir, "tick")

    def _totals(self, spark: SparkSession, ticks: list[int]) -> DataFrame:
        if not ticks:
            return spark.createDataFrame([], TOTALS)
        reader = spark.read.schema(TOTALS).option("basePath", self.totals_dir)
        return reader.parquet(*[f"{self.totals_dir}/tick={t}" for t in ticks])

    def rank(self, spark: SparkSession, changed: list[int], last: int) -> None:
        """Rank all ticks up to ``last`` from the first one on that got reviews (``changed``) or has no board yet.

        A tick's totals are stored once its board is out, so after a failure no board is missed.
        """
        listed = file_ticks(self.manifest()).where(F.col("tick") <= last).select("tick").distinct()
        listed = [r["tick"] for r in listed.collect()]
        done = partition_numbers(spark, self.totals_dir, "tick")
        first = min([*changed, *(t for t in listed if t not in done)], default=None)
        if first is None:
            return
        ticks = sorted(t for t in listed if t >= first)
        own = sorted(partition_numbers(spark, self.state_dir, "tick").intersection(ticks))
        before = self._totals(spark, sorted(t for t in done if t < first)[-1:])
        parts = before.unionByName(stored_summaries(spark, self.state_dir, own).drop("batch_id"))
        later = F.filter(F.array(*[F.lit(t).cast("long") for t in ticks]), lambda t: t >= F.col("tick"))
        totals = materialize(resum(parts.select("cuisine", *MEASURES, F.explode(later).alias("tick")), "cuisine", ("tick",)))
        ranked = rank_summary(totals, "cuisine", ("tick",), FLOOR, self.limit_pct, self.k)
        write_ranking(ranked, self.output_dir, "tick", ticks, "parquet", self.show)
        if self.changes_dir:
            start = rank_summary(before, "cuisine", ("tick",), FLOOR, self.limit_pct, self.k)
            write_ranking(board_changes(start.unionByName(ranked), ticks), self.changes_dir, "tick", ticks, "parquet", False)
        write_partitions(totals, self.totals_dir, "tick")

    def finish(self, spark: SparkSession) -> None:
        """Rank the ticks after the last one that brought a review, up to the manifest's last."""
        last = file_ticks(self.manifest()).agg(F.max("tick")).first()[0]
        if last is not None and folder_exists(spark, f"{self.state_dir}_latest"):
            self.rank(spark, [], last)


def board_changes(boards: DataFrame, ticks: list[int]) -> DataFrame:
    """What each of ``ticks`` changed: one row per cuisine that entered, left or has another rank than on the board before.

    ``boards`` also holds the board before the first of ``ticks``.  ``old_rank`` is null where a
    cuisine enters, ``new_rank`` where it leaves; null is a cuisine.
    """
    following = F.array_min(F.filter(F.array(*[F.lit(t).cast("long") for t in ticks]), lambda t: t > F.col("tick")))
    none = F.lit(None).cast("long")
    old = boards.select(following.alias("tick"), "cuisine", F.col("rank").alias("old_rank"), none.alias("new_rank"))
    new = boards.where(F.col("tick") >= ticks[0]).select("tick", "cuisine", none, "rank")
    pairs = old.where(F.col("tick").isNotNull()).union(new).groupBy("tick", "cuisine")
    return pairs.agg(F.max("old_rank").alias("old_rank"), F.max("new_rank").alias("new_rank")).where("not (old_rank <=> new_rank)")


def running_leaderboards(board: RunningBoard, archive: Callable[[], DataFrame], quarantine_dir: str | None = None) -> BatchHandler:
    """Each batch adds its reviews to their ticks and ranks the boards from its earliest tick on.

    The archive is summed up once, in the first batch.  Totals are stored per tick, so a
    batch usually adds one tick to the totals before it; only a late file changes more.
    A replayed batch replaces its own summaries and so counts once.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id == 0:
            board.start(archive())
        parsed = invalid_text_only(parsed_lines(batch)).persist()
        ticks = store_summary(reviews_of_batch(parsed, board.manifest, quarantine_dir, batch_id), board.state_dir, batch_id)
        parsed.unpersist()
        previous = latest_tick(spark, board.state_dir, batch_id - 1)
        latest = max([*ticks, *([] if previous is None else [previous])], default=None)
        if latest is not None:
            board.rank(spark, ticks, latest)
        note_latest_tick(spark, board.state_dir, batch_id, latest)

    return handle
