"""The feed jobs as runnable streaming queries.

A :class:`FeedJob` names the watched folder, the manifest (None: each
micro-batch is a tick of its own) and a work folder that holds the query's
checkpoint, its window state, its output and its quarantine.  Keep the work folder on the shared file system: checkpoint and
state must survive together for a restart to resume where it stopped.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateboard.functions.scoring import DEFAULT_LIMIT_PCT, DEFAULT_TOP_K
from plateboard.sources.archive import read_reviews
from plateboard.sources.feed import file_ticks, read_manifest, with_known_tick
from plateboard.streaming import batches, running
from plateboard.streaming.runner import BatchHandler, run_available, start
from plateboard.streaming.source import feed_stream


@dataclass(frozen=True)
class FeedJob:
    watch_dir: str
    manifest_path: str | None
    work_dir: str
    #: Files that one micro-batch takes at most, so that a backlog is worked off in several; None: all there are.
    max_files: int | None = None

    @property
    def checkpoint(self) -> str:
        return f"{self.work_dir}/checkpoint"

    @property
    def state(self) -> str:
        return f"{self.work_dir}/state"

    @property
    def output(self) -> str:
        return f"{self.work_dir}/output"

    @property
    def quarantine(self) -> str:
        return f"{self.work_dir}/quarantine"

    @property
    def changes(self) -> str:
        return f"{self.work_dir}/changes"

    def manifest(self, spark: SparkSession) -> DataFrame:
        return read_manifest(spark, self.manifest_path)

    def manifest_reader(self, spark: SparkSession) -> batches.Manifest | None:
        """Reads the manifest anew at each call; its columns are looked up in the files only once."""
        if not self.manifest_path:
            return None
        schema = cache(lambda: self.manifest(spark).schema)
        return lambda: spark.read.schema(schema()).parquet(self.manifest_path)


def leaderboard_handler(
    spark: SparkSession, job: FeedJob, limit_pct: float = DEFAULT_LIMIT_PCT, k: int | None = DEFAULT_TOP_K,
    fmt: str = "parquet", show: bool = True,
) -> BatchHandler:
    return batches.tick_leaderboards(job.manifest_reader(spark), job.state, job.output, job.quarantine, limit_pct, k, fmt, show)


def window_handler(
    spark: SparkSession, job: FeedJob, size: int = 4, slide: int = 4, limit_pct: float = DEFAULT_LIMIT_PCT,
    k: int | None = DEFAULT_TOP_K, fmt: str = "parquet", show: bool = True, key: str = "cuisine", late_ticks: int | None = None,
) -> BatchHandler:
    return batches.window_leaderboards(
        job.manifest_reader(spark), job.state, job.output, size, slide, job.quarantine, limit_pct, k, fmt, show, key, late_ticks
    )


def running_handler(
    spark: SparkSession, job: FeedJob, archive: str, limit_pct: float = DEFAULT_LIMIT_PCT, k: int | None = DEFAULT_TOP_K, show: bool = True,
    changes: bool = False,
) -> BatchHandler:
    """The all-time leaderboard: the reviews at ``archive`` and all that the feed has brought, ranked after every tick.

    With ``changes``, the cuisines that enter, leave or change rank are kept for each tick; see :func:`read_changes`.
    """
    board = running.RunningBoard(job.manifest_reader(spark), job.state, job.output, limit_pct, k, show, job.changes if changes else None)
    return running.running_leaderboards(board, partial(read_reviews, spark, archive), job.quarantine)


def finish_running(
    spark: SparkSession, job: FeedJob, limit_pct: float = DEFAULT_LIMIT_PCT, k: int | None = DEFAULT_TOP_K, show: bool = True,
    changes: bool = False,
) -> None:
    """Write the boards of the last ticks if those brought no review."""
    changes_dir = job.changes if changes else None
    running.RunningBoard(job.manifest_reader(spark), job.state, job.output, limit_pct, k, show, changes_dir).finish(spark)


def read_changes(spark: SparkSession, job: FeedJob) -> DataFrame:
    """What every tick changed on the all-time leaderboard: tick, cuisine, old_rank, new_rank."""
    schema = "cuisine string, old_rank long, new_rank long, tick long"
    found = spark.read.schema(schema).parquet(job.changes) if _has_files(spark, job.changes) else spark.createDataFrame([], schema)
    return found.select("tick", "cuisine", "old_rank", "new_rank")


def start_lines(spark: SparkSession, job: FeedJob, handler: BatchHandler, processing_time: str = "0 seconds"):
    """Start a line job that keeps running and picks up files as they land."""
    return start(feed_stream(spark, job.watch_dir, job.max_files), handler, job.checkpoint, processing_time)


def feed_lines(spark: SparkSession, job: FeedJob) -> DataFrame:
    """The job's watched folder as a stream of lines, for any number of runs."""
    return feed_stream(spark, job.watch_dir, job.max_files)


def run_lines(spark: SparkSession, job: FeedJob, handler: BatchHandler, lines: DataFrame | None = None) -> None:
    """One bounded run of a line job: every file now in the folder, then stop.

    Opening the stream lists the whole folder.  A process that runs the job after every delivery
    opens it once, with :func:`feed_lines`, and hands it in as ``lines``.
    """
    run_available(feed_lines(spark, job) if lines is None else lines, handler, job.checkpoint)


def start_leaderboard_service(
    spark: SparkSession, job: FeedJob, processing_time: str = "3 seconds",
    limit_pct: float = DEFAULT_LIMIT_PCT, k: int | None = DEFAULT_TOP_K, show: bool = True,
):
    """The per-batch leaderboard as a long-running query cut every ``processing_time``.

    Each micro-batch holds what arrived during its interval and is ranked on
    its own, keyed by ``batch_id``.
    """
    handler = batches.batch_leaderboards(job.output, job.quarantine, limit_pct, k, show)
    return start(feed_stream(spark, job.watch_dir, job.max_files), handler, job.checkpoint, processing_time)


def start_window_service(
    spark: SparkSession, job: FeedJob, size: int = 4, slide: int = 4, processing_time: str = "3 seconds",
    limit_pct: float = DEFAULT_LIMIT_PCT, k: int | None = DEFAULT_TOP_K, show: bool = True, late_ticks: int | None = None,
):
    """The windowed leaderboard as a long-running query cut every ``processing_time``.

    With a manifest, windows count its ticks.  Without one they count the micro-batches
    that brought files: each holds the last ``size`` of them, every ``slide`` of them.
    ``late_ticks`` keeps the state bounded, see :func:`plateboard.streaming.batches.window_leaderboards`.
    """
    handler = window_handler(spark, job, size, slide, limit_pct, k, show=show, late_ticks=late_ticks)
    return start_lines(spark, job, handler, processing_time)


def finish_windows(
    spark: SparkSession, job: FeedJob, size: int = 4, slide: int = 4, limit_pct: float = DEFAULT_LIMIT_PCT,
    k: int | None = DEFAULT_TOP_K, fmt: str = "parquet", show: bool = True, key: str = "cuisine",
) -> None:
    """Close the windows that end after the last tick that brought files, up to the manifest's last tick.

    Without a manifest no tick is without files, so there is nothing to close.
    """
    if not job.manifest_path:
        return
    last = job.manifest(spark).agg(F.max(F.col("tick").cast("long")).alias("m")).collect()[0]["m"]
    if last is not None:
        batches.finish_windows(spark, job.state, job.output, int(last), size, slide, limit_pct, k, fmt, show, key)


def run_event_time(
    spark: SparkSession, job: FeedJob, delay: str = "30 minutes", window: str = "1 hour", state_partitions: int = 8
) -> None:
    """One bounded run of the posting-time window aggregation; changed windows go to the job's output.

    The state is one row per cuisine and open window, however many reviews those hold.  Every batch loads and stores
    each of its ``state_partitions``, so they are few; the first run on a checkpoint fixes their number.
    """
    from plateboard.streaming import event_time

    lines = feed_stream(spark, job.watch_dir, job.max_files, {"spark.sql.shuffle.partitions": str(state_partitions)})
    aggs = event_time.window_aggregates(event_time.posted_reviews(lines), delay, window)
    q = (
        aggs.writeStream.outputMode("update")
        .foreachBatch(event_time.record_updates(job.output))
        .option("checkpointLocation", job.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(f"feed query failed: {q.exception()}")


def read_output(spark: SparkSession, job: FeedJob, fmt: str = "parquet", schema=None) -> DataFrame:
    """Everything a job wrote, with the partition column (tick or window_end) taken from the folder names.

    With a ``schema``, a job that wrote no rows yet reads as an empty table.
    """
    if schema is not None and not _has_files(spark, job.output):
        return spark.createDataFrame([], schema)
    if fmt == "json":
        reader = spark.read.option("mode", "FAILFAST")
        if schema is not None:
            reader = reader.schema(schema)
        return reader.json(job.output)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(job.output)


def quarantine_report(spark: SparkSession, job: FeedJob) -> DataFrame:
    """Every invalid line that a job has met, to be mended and replayed: file_name, tick, value, reason.

    Each batch keeps its own part of the quarantine, so a replayed batch lists its lines once.
    Without a manifest, ``tick`` is the number of the micro-batch.
    """
    schema = "file_name string, value string, reason string, batch_id long"
    bad = spark.read.schema(schema).parquet(job.quarantine) if _has_files(spark, job.quarantine) else spark.createDataFrame([], schema)
    placed = with_known_tick(bad, file_ticks(job.manifest(spark))) if job.manifest_path else bad.withColumn("tick", F.col("batch_id"))
    return placed.select("file_name", "tick", "value", "reason")


def _has_files(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` exists and holds at least one data file (a metadata listing)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return False
    files = fs.listFiles(path, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False
