"""Per-batch handlers (``foreachBatch`` functions) for the feed jobs.

Every handler writes only into folders keyed by what the batch computed
(``tick=N`` or ``window_end=N``), with dynamic partition overwrite, so a
replayed batch replaces its own output and leaves other batches alone.

Ticks come from a manifest that lists the files.  Without one, every
micro-batch is a tick of its own, numbered by its batch id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from plateboard.functions.scoring import DEFAULT_LIMIT_PCT, DEFAULT_TOP_K
from plateboard.operators.leaderboard import leaderboard, rank_summary
from plateboard.operators.ranking import VOLUME_ORDER, rank_rows
from plateboard.operators.summary import FLOOR, key_summary, resum
from plateboard.operators.windows import window_ends
from plateboard.sources.feed import file_ticks, with_known_tick
from plateboard.sources.ingest import parse_lines, quarantine, restaurant_id, valid_reviews
from plateboard.streaming.retention import Retention
from plateboard.streaming.source import folder_exists

BatchHandler = Callable[[DataFrame, int], None]
#: Reads the manifest; called in every batch, so files listed after the job started are known.
Manifest = Callable[[], DataFrame]

#: What the stream jobs may rank, with its type.
KEYS = {"cuisine": "string", "restaurant_id": "bigint"}


def parsed_lines(batch: DataFrame, key: str = "cuisine") -> DataFrame:
    """The lines of a batch parsed into reviews; lines without a usable restaurant id are invalid where that is the key."""
    return parse_lines(batch) if key == "cuisine" else parse_lines(batch, fields={key: restaurant_id()}, required=(key,))


def invalid_text_only(parsed: DataFrame) -> DataFrame:
    """Parsed lines as a batch caches them: the text, which is most of a line, is kept of invalid ones only."""
    return parsed.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))


def write_partitions(df: DataFrame, path: str, by: str | tuple[str, ...], fmt: str = "parquet") -> None:
    """Overwrite only the ``by=value`` folders that ``df`` has rows for; several columns make nested folders."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*([by] if isinstance(by, str) else by))
    if fmt == "json":
        writer.option("ignoreNullFields", "false").json(path)
    else:
        writer.parquet(path)


def write_noting(df: DataFrame, path: str, by: str, within: tuple[str, ...] = (), fmt: str = "parquet") -> list[int]:
    """:func:`write_partitions`, which also returns the values of ``by`` that it wrote, noted by the job that writes."""
    noted = Observation()
    write_partitions(df.observe(noted, F.collect_set(by).alias("values")), path, (by, *within), fmt)
    return sorted(noted.get.get("values") or [])


def write_ranking(ranked: DataFrame, path: str, by: str, scopes: list[int], fmt: str, show: bool) -> None:
    """Replace the rankings of ``scopes`` (values of ``by``) with those in ``ranked``, and print the best rows of each.

    A scope without rows may have had some before more reviews arrived; those are emptied too.
    """
    if show:
        ranked = ranked.persist()
    filled = write_noting(ranked, path, by, fmt=fmt)
    for scope in scopes:
        folder = f"{path}/{by}={scope}"
        if scope not in filled and folder_exists(ranked.sparkSession, folder):
            ranked.drop(by).limit(0).write.mode("overwrite").format(fmt).save(folder)
    if show:
        best = ranked.where(F.col("rank") <= DEFAULT_TOP_K).orderBy(by, "rank")
        best.show(DEFAULT_TOP_K * max(1, len(filled)), truncate=False)
        ranked.unpersist()


def reviews_of_batch(parsed: DataFrame, manifest: Manifest | None, quarantine_dir: str | None, batch_id: int) -> DataFrame:
    """Valid reviews of a parsed batch in their ticks; invalid lines go to the quarantine."""
    if quarantine_dir:
        bad = quarantine(parsed, ("file_name", "value")).withColumn("batch_id", F.lit(batch_id).cast("long"))
        write_partitions(bad, quarantine_dir, "batch_id")
    reviews = valid_reviews(parsed)
    if manifest is None:
        return reviews.withColumn("tick", F.lit(batch_id).cast("long"))
    return with_known_tick(reviews, file_ticks(manifest()))


def store_summary(reviews: DataFrame, state_dir: str, batch_id: int, key: str = "cuisine") -> list[int]:
    """Keep the batch's summary of each tick in ``state_dir``, replacing that of an earlier try; returns its ticks."""
    summary = key_summary(reviews, key, ("tick",)).withColumn("batch_id", F.lit(batch_id).cast("long"))
    return write_noting(summary, state_dir, "tick", ("batch_id",))


def stored_summaries(spark: SparkSession, state_dir: str, ticks: list[int], key: str = "cuisine") -> DataFrame:
    """The stored summaries of ``ticks`` from every batch; only their folders are read."""
    schema = f"{key} {KEYS[key]}, reviews long, neg_reviews long, net_points long, tick long, batch_id long"
    if not ticks:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", state_dir).parquet(*[f"{state_dir}/tick={t}" for t in ticks])


def tick_leaderboards(
    manifest: Manifest | None,
    state_dir: str,
    output_dir: str,
    quarantine_dir: str | None = None,
    limit_pct: float = DEFAULT_LIMIT_PCT,
    k: int | None = DEFAULT_TOP_K,
    fmt: str = "parquet",
    show: bool = True,
) -> BatchHandler:
    """Leaderboard of each tick in the batch, over all that has arrived for the tick so far (floored threshold).

    Summaries are kept per tick and batch in ``state_dir``, so a tick may arrive in any number of batches.

    ``k=None`` writes every qualified key of the tick instead of the first ``k``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch)
        if quarantine_dir:
            parsed = invalid_text_only(parsed).persist()
        ticks = store_summary(reviews_of_batch(parsed, manifest, quarantine_dir, batch_id), state_dir, batch_id)
        summary = resum(stored_summaries(batch.sparkSession, state_dir, ticks), "cuisine", ("tick",))
        write_ranking(rank_summary(summary, "cuisine", ("tick",), FLOOR, limit_pct, k), output_dir, "tick", ticks, fmt, show)
        parsed.unpersist()

    return handle


def batch_leaderboards(
    output_dir: str,
    quarantine_dir: str | None = None,
    limit_pct: float = DEFAULT_LIMIT_PCT,
    k: int | None = DEFAULT_TOP_K,
    show: bool = True,
) -> BatchHandler:
    """Leaderboard of each micro-batch as a whole, whatever ticks its files belong to.

    This is the scope of a wall-clock trigger: a batch holds what arrived in
    its interval, and is judged on its own with a floored threshold.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch)
        if quarantine_dir:
            parsed = invalid_text_only(parsed).persist()
            bad = quarantine(parsed, ("file_name", "value")).withColumn("batch_id", F.lit(batch_id).cast("long"))
            write_partitions(bad, quarantine_dir, "batch_id")
        reviews = valid_reviews(parsed).withColumn("batch_id", F.lit(batch_id).cast("long"))
        result = leaderboard(reviews, "cuisine", ("batch_id",), FLOOR, limit_pct, k)
        if show:
            result = result.persist()
        write_partitions(result, output_dir, "batch_id")
        if show:
            result.orderBy("rank").show(DEFAULT_TOP_K, truncate=False)
            result.unpersist()
        parsed.unpersist()

    return handle


def tick_volume_ranks(manifest: Manifest, state_dir: str, output_dir: str) -> BatchHandler:
    """Every cuisine of each tick in the batch, ranked by the number of reviews that have arrived for the tick."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        ticks = store_summary(reviews_of_batch(parse_lines(batch), manifest, None, batch_id), state_dir, batch_id)
        summary = resum(stored_summaries(batch.sparkSession, state_dir, ticks), "cuisine", ("tick",))
        write_partitions(rank_rows(summary, "cuisine", ("tick",), VOLUME_ORDER), output_dir, "tick")

    return handle


def tick_review_counts(manifest: Manifest, state_dir: str, output_dir: str) -> BatchHandler:
    """Number of valid reviews that have arrived for each tick in the batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        ticks = store_summary(reviews_of_batch(parse_lines(batch), manifest, None, batch_id), state_dir, batch_id)
        stored = stored_summaries(batch.sparkSession, state_dir, ticks)
        write_partitions(stored.groupBy("tick").agg(F.sum("reviews").alias("reviews")), output_dir, "tick")

    return handle


def lines_with_tick(manifest: Manifest, output_dir: str) -> BatchHandler:
    """Every line read, with its file name and the tick of its file, kept per batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = with_known_tick(batch, file_ticks(manifest())).select("file_name", "tick", "value")
        write_partitions(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), output_dir, "batch_id")

    return handle


# -- windows of ticks ------------------------------------------------------------


def ends_to_rank(ticks: list[int], previous: int | None, latest: int, size: int, slide: int) -> list[int]:
    """Ends of the closed windows that a batch with ``ticks`` changes or closes.

    ``previous`` is the latest tick before the batch (None: the batch is the first), ``latest`` the latest with it.
    """
    closing = range(previous + 1, min(previous + size - 1, latest) + 1) if previous is not None else ()
    holding = (e for t in ticks for e in range(t, min(t + size - 1, latest) + 1))
    return sorted({e for e in (*closing, *holding) if (e + 1) % slide == 0})


def rank_windows(
    spark: SparkSession,
    state_dir: str,
    output_dir: str,
    ends: list[int],
    size: int,
    slide: int,
    limit_pct: float = DEFAULT_LIMIT_PCT,
    k: int | None = DEFAULT_TOP_K,
    fmt: str = "parquet",
    show: bool = True,
    key: str = "cuisine",
) -> None:
    """Rank the windows ending at ``ends`` from the stored summaries of their ticks and write them."""
    held = sorted({t for e in ends for t in range(max(e - size + 1, 0), e + 1)})
    present = [t for t in held if folder_exists(spark, f"{state_dir}/tick={t}")]
    if not present:
        return
    stored = stored_summaries(spark, state_dir, present, key)
    containing = window_ends(F.col("tick").cast("long"), size, slide, F.lit(max(ends)).cast("long"))
    wanted = F.array(*[F.lit(e).cast("long") for e in ends])
    exploded = stored.select(
        F.explode(F.array_intersect(containing, wanted)).alias("window_end"), key, "reviews", "neg_reviews", "net_points"
    )
    ranked = rank_summary(resum(exploded, key, ("window_end",)), key, ("window_end",), FLOOR, limit_pct, k)
    write_ranking(ranked, output_dir, "window_end", ends, fmt, show)


def latest_tick(spark: SparkSession, state_dir: str, batch_id: int) -> int | None:
    """The latest tick that had arrived when batch ``batch_id`` was done; None before the first review."""
    folder = f"{state_dir}_latest/batch_id={batch_id}"
    return spark.read.schema("latest long").parquet(folder).first()[0] if batch_id >= 0 else None


def note_latest_tick(spark: SparkSession, state_dir: str, batch_id: int, latest: int | None) -> None:
    noted = spark.range(0, 1, 1, 1).select(F.lit(latest).cast("long").alias("latest"))
    noted.write.mode("overwrite").parquet(f"{state_dir}_latest/batch_id={batch_id}")


def window_leaderboards(
    manifest: Manifest | None,
    state_dir: str,
    output_dir: str,
    size: int = 4,
    slide: int = 4,
    quarantine_dir: str | None = None,
    limit_pct: float = DEFAULT_LIMIT_PCT,
    k: int | None = DEFAULT_TOP_K,
    fmt: str = "parquet",
    show: bool = True,
    key: str = "cuisine",
    late_ticks: int | None = None,
) -> BatchHandler:
    """Windowed leaderboard: keep each batch's per-tick summary, rank windows as they close.

    The state is the per-tick summaries in ``state_dir`` (one row per tick,
    batch and key), kept beside the checkpoint: a window reads only its
    ticks' summaries, and keys, thresholds and ranks are computed per window.
    A window closes when a batch reaches its last tick; a late file ranks the
    closed windows that hold its tick again, and no others.  Each batch notes
    the latest tick beside the state, where the next batch finds it.

    With ``late_ticks``, files may come that many ticks late at most: reviews that come later go to
    the quarantine, and summaries that no window needs any more are removed.  Raising it
    for a job that has run already needs a new work folder.
    """
    if late_ticks is not None and not quarantine_dir:
        raise ValueError("late_ticks needs a quarantine for the reviews that come later")
    retention = None if late_ticks is None else Retention(state_dir, late_ticks, size)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = latest_tick(spark, state_dir, batch_id - 1)
        parsed = parsed_lines(batch, key)
        if quarantine_dir:  # with a retention, valid lines may yet turn out too late
            parsed = (parsed if retention else invalid_text_only(parsed)).persist()
        lines = parsed
        if retention:
            retention.begin(spark)
            if manifest is not None:
                lines = retention.mark_late(parsed, file_ticks(manifest()), previous)
        ticks = store_summary(reviews_of_batch(lines, manifest, quarantine_dir, batch_id), state_dir, batch_id, key)
        parsed.unpersist()
        if manifest is None:
            ticks = [batch_id]
        latest = max([*ticks, *([] if previous is None else [previous])], default=None)
        if ticks:
            ends = ends_to_rank(ticks, previous, latest, size, slide)
            rank_windows(spark, state_dir, output_dir, ends, size, slide, limit_pct, k, fmt, show, key)
        note_latest_tick(spark, state_dir, batch_id, latest)
        if retention:
            retention.end(spark, ticks, batch_id, previous)

    return handle


def finish_windows(
    spark: SparkSession,
    state_dir: str,
    output_dir: str,
    last_tick: int,
    size: int = 4,
    slide: int = 4,
    limit_pct: float = DEFAULT_LIMIT_PCT,
    k: int | None = DEFAULT_TOP_K,
    fmt: str = "parquet",
    show: bool = True,
    key: str = "cuisine",
) -> None:
    """After the feed ends, rank the windows that close on ticks no file arrived in."""
    if not folder_exists(spark, f"{state_dir}_latest"):
        return
    latest = spark.read.schema("latest long").parquet(f"{state_dir}_latest").agg(F.max("latest")).first()[0]
    if latest is not None:
        ends = ends_to_rank([], latest, last_tick, size, slide)
        rank_windows(spark, state_dir, output_dir, ends, size, slide, limit_pct, k, fmt, show, key)


def batch_lines(manifest: Manifest, output_dir: str) -> BatchHandler:
    """How many lines each batch brought for each tick."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = with_known_tick(batch, file_ticks(manifest())).groupBy("tick").agg(F.count(F.lit(1)).alias("lines"))
        write_partitions(lines.withColumn("batch_id", F.lit(batch_id).cast("long")), output_dir, "batch_id")

    return handle


def tick_contents(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Files (empty ones included, from the manifest) and lines of each tick, from what :func:`batch_lines` wrote."""
    files = file_ticks(manifest).groupBy("tick").agg(F.count(F.lit(1)).alias("files"))
    counted = lines.groupBy("tick").agg(F.sum("lines").alias("lines"))
    return files.join(counted, "tick", "left").select("tick", "files", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"))
