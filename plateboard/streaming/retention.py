"""Bounds the state of a window job that runs for months.

With a limit on how many ticks behind the latest a file may arrive, summaries of older
ticks can change no window any more.  They are removed, and reviews that come even later
go to the quarantine, from where they can be restated in a batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateboard.streaming.source import hadoop_path, partition_numbers

TOO_LATE = "later than its windows are kept"


class Retention:
    """What a window job keeps in ``state_dir`` if files come at most ``late_ticks`` ticks late.

    Lateness is measured from the latest tick before the batch, so a batch that is done again
    decides alike.  Only folders made through this object are removed: what an earlier process left
    stays, which is at most the ticks that were open when it ended.
    """

    def __init__(self, state_dir: str, late_ticks: int, size: int):
        if late_ticks < 0:
            raise ValueError("late_ticks must not be negative")
        self.state_dir, self.late_ticks, self.size = state_dir, late_ticks, size
        self._earlier: dict[str, set[int]] = {}
        self._made: dict[str, set[int]] = {"tick": set(), "batch_id": set()}

    def _parent(self, by: str) -> str:
        return self.state_dir if by == "tick" else f"{self.state_dir}_latest"

    def begin(self, spark: SparkSession) -> None:
        """Note, before the first batch writes, which folders are there already."""
        if not self._earlier:
            self._earlier = {by: partition_numbers(spark, self._parent(by), by) for by in self._made}

    def mark_late(self, parsed: DataFrame, ticks: DataFrame, previous: int | None) -> DataFrame:
        """Parsed lines, those of files that came too late with a reason; ``ticks`` has ``file_name`` and ``tick``."""
        if previous is None:
            return parsed
        late = ticks.where(F.col("tick") < previous - self.late_ticks).select("file_name", F.lit(TOO_LATE).alias("_late")).distinct()
        return parsed.join(late, "file_name", "left").withColumn("reason", F.coalesce("reason", "_late")).drop("_late")

    def end(self, spark: SparkSession, ticks: list[int], batch_id: int, previous: int | None) -> None:
        """After a batch with ``ticks``: remove what neither a later batch nor this one, done again, can need."""
        self._made["tick"] |= set(ticks) - self._earlier["tick"]
        self._made["batch_id"] |= {batch_id} - self._earlier["batch_id"]
        if previous is not None:
            self._remove(spark, "tick", previous - self.late_ticks - self.size + 1)
        self._remove(spark, "batch_id", batch_id - 1)

    def _remove(self, spark: SparkSession, by: str, first_kept: int) -> None:
        for number in sorted(n for n in self._made[by] if n < first_kept):
            path, fs = hadoop_path(spark, f"{self._parent(by)}/{by}={number}")
            fs.delete(path, True)
            self._made[by].remove(number)
