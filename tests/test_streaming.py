"""Stream jobs on a hand-made feed: one file per tick, played into a watched folder tick by tick."""

import json
import os
import shutil
import tempfile
from collections import Counter
from functools import partial

import pytest

from plateboard.streaming import batches, event_time, jobs
from plateboard.streaming.runner import run_available
from plateboard.streaming.source import feed_stream, read_folder
from tests.test_feed import BATCHES, EXPECTED


def _write_feed(root):
    """Made-up feed files, one per tick; tick 2 is an empty file. Returns the manifest path."""
    lines = {t: [] for t in range(8)}
    for b, c, e, p, n in BATCHES:
        for _ in range(n):
            lines[b].append(json.dumps({"cuisine": c, "evaluation": e, "points": p, "review_id": len(lines[b])}))
    lines[5].append("{'cuisine': 'B'}")  # a bad line; it must be quarantined, not counted
    landing = os.path.join(root, "landing")
    manifest = []
    for t, ls in lines.items():
        name = f"in/t{t:03d}/part-{t}.jsonl"
        path = os.path.join(landing, str(t), name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write("".join(x + "\n" for x in ls))
        manifest.append((name, t))
    return landing, manifest


def _publish(landing, watch, t):
    src = os.path.join(landing, str(t))
    for dirpath, _, files in os.walk(src):
        for fn in files:
            rel = os.path.relpath(os.path.join(dirpath, fn), src)
            dst = os.path.join(watch, rel)
            os.makedirs(os.path.dirname(dst), exist_ok=True)
            shutil.move(os.path.join(dirpath, fn), dst)


@pytest.fixture()
def feed(spark):
    root = tempfile.mkdtemp(prefix="feed-")
    landing, manifest = _write_feed(root)
    man_path = os.path.join(root, "manifest")
    spark.createDataFrame(manifest, "file_name string, tick bigint").write.parquet(man_path)
    job = jobs.FeedJob(os.path.join(root, "watch"), man_path, os.path.join(root, "work"))
    os.makedirs(job.watch_dir)
    return spark, landing, job


def _by_scope(rows, scope):
    got = {}
    for r in sorted(rows, key=lambda r: (r[scope], r["rank"])):
        got.setdefault(r[scope], []).append((r["cuisine"], r["reviews"], r["neg_reviews"], r["net_points"], r["avg_points"]))
    return got


def test_per_batch_leaderboard(feed):
    spark, landing, job = feed
    handler = jobs.leaderboard_handler(spark, job, show=False)
    for t in range(8):
        _publish(landing, job.watch_dir, t)
        jobs.run_lines(spark, job, handler)
    assert _by_scope(jobs.read_output(spark, job).collect(), "tick") == EXPECTED[(1, 1)]
    bad = spark.read.parquet(job.quarantine).collect()
    assert [r["value"] for r in bad] == ["{'cuisine': 'B'}"]


@pytest.mark.parametrize("size,slide", [(4, 4), (4, 2), (2, 3)])
def test_windowed_leaderboard_with_restart(feed, size, slide):
    spark, landing, job = feed
    handler = jobs.window_handler(spark, job, size, slide, show=False)
    for t in range(8):
        if t == 6:
            # a restarted process builds a new handler on the same checkpoint and state
            handler = jobs.window_handler(spark, job, size, slide, show=False)
        _publish(landing, job.watch_dir, t)
        jobs.run_lines(spark, job, handler)
    jobs.finish_windows(spark, job, size, slide, show=False)
    assert _by_scope(jobs.read_output(spark, job).collect(), "window_end") == EXPECTED[(size, slide)]


def test_a_late_file_changes_only_the_windows_that_hold_its_tick(feed):
    spark, landing, job = feed
    handler = jobs.window_handler(spark, job, 2, 2, show=False)
    for t in range(8):
        _publish(landing, job.watch_dir, t)
        jobs.run_lines(spark, job, handler)
    written = lambda: {e: sorted(os.listdir(f"{job.output}/window_end={e}")) for e in (1, 3, 5, 7) if os.path.exists(f"{job.output}/window_end={e}")}
    before, ranked = written(), _by_scope(jobs.read_output(spark, job).collect(), "window_end")
    assert ranked == EXPECTED[(2, 2)]
    end = min(ranked)
    spark.createDataFrame([("late.jsonl", end)], "file_name string, tick bigint").write.mode("append").parquet(job.manifest_path)
    # made-up late reviews: so many bad ones, of every ranked cuisine, that no cuisine of the window qualifies
    with open(os.path.join(job.watch_dir, "late.jsonl"), "w", encoding="utf-8") as f:
        for cuisine in "ABC":
            f.write((json.dumps({"cuisine": cuisine, "evaluation": "Negative", "points": 1}) + "\n") * 50)

    def crash_after_write(batch, batch_id):
        handler(batch, batch_id)
        raise RuntimeError("made-up failure after the batch wrote its output")

    with pytest.raises(Exception, match="made-up failure"):
        jobs.run_lines(spark, job, crash_after_write)
    jobs.run_lines(spark, job, handler)
    del ranked[end]
    assert _by_scope(jobs.read_output(spark, job).collect(), "window_end") == ranked
    after = written()
    assert {e for e in before if before[e] != after[e]} == {end}


def test_volume_ranks_and_review_counts_of_one_run_over_a_full_folder(feed):
    spark, landing, job = feed
    for t in range(8):
        _publish(landing, job.watch_dir, t)
    want = {}
    for b, c, _, _, n in BATCHES:
        want.setdefault(b, Counter())[c] += n
    ranks, counts = (jobs.FeedJob(job.watch_dir, job.manifest_path, f"{job.work_dir}/{name}") for name in ("ranks", "counts"))
    jobs.run_lines(spark, ranks, batches.tick_volume_ranks(ranks.manifest_reader(spark), ranks.state, ranks.output))
    got = {(r["tick"], r["rank"]): (r["cuisine"], r["reviews"]) for r in jobs.read_output(spark, ranks).collect()}
    assert got == {
        (t, i): row for t, c in want.items() for i, row in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0] is not None, x[0])), 1)
    }
    jobs.run_lines(spark, counts, batches.tick_review_counts(counts.manifest_reader(spark), counts.state, counts.output))
    assert {r["tick"]: r["reviews"] for r in jobs.read_output(spark, counts).collect()} == {t: sum(c.values()) for t, c in want.items()}


@pytest.mark.parametrize("scope", ["tick", "window_end"])
def test_exports_write_every_qualified_cuisine_as_json_lines(feed, scope):
    spark, landing, job = feed
    make = jobs.leaderboard_handler if scope == "tick" else jobs.window_handler
    for t in range(8):
        _publish(landing, job.watch_dir, t)
    jobs.run_lines(spark, job, make(spark, job, k=None, fmt="json", show=False))
    want = EXPECTED[(1, 1) if scope == "tick" else (4, 4)]
    assert _by_scope(jobs.read_output(spark, job, "json").collect(), scope) == want


def test_replayed_batch_overwrites_its_output(feed):
    spark, landing, job = feed
    handler = jobs.leaderboard_handler(spark, job, show=False)
    for t in range(4):
        _publish(landing, job.watch_dir, t)
        jobs.run_lines(spark, job, handler)

    def crash_after_write(batch, batch_id):
        handler(batch, batch_id)
        raise RuntimeError("made-up failure after the batch wrote its output")

    _publish(landing, job.watch_dir, 4)
    with pytest.raises(Exception):
        jobs.run_lines(spark, job, crash_after_write)
    jobs.run_lines(spark, job, handler)  # replays tick 4
    for t in range(5, 8):
        _publish(landing, job.watch_dir, t)
        jobs.run_lines(spark, job, handler)
    assert _by_scope(jobs.read_output(spark, job).collect(), "tick") == EXPECTED[(1, 1)]


def test_ticks_split_over_batches_and_listed_late(feed):
    """One file per batch, a tick in two batches, and files that the manifest lists only after the job was set up."""
    spark, landing, job = feed
    handler = jobs.leaderboard_handler(spark, job, show=False)
    for t in range(8):
        _publish(landing, job.watch_dir, t)
    late = os.path.join(job.watch_dir, "in", "late.jsonl")
    with open(late, "w", encoding="utf-8") as f:  # a made-up review for tick 0, in a file of its own
        f.write(json.dumps({"cuisine": "Z", "evaluation": "Positive", "points": 9}) + "\n")
    stream = lambda: feed_stream(spark, job.watch_dir, 1)
    with pytest.raises(Exception, match="not in the manifest"):
        run_available(stream(), handler, job.checkpoint)
    spark.createDataFrame([("in/late.jsonl", 0)], "file_name string, tick bigint").write.mode("append").parquet(job.manifest_path)
    run_available(stream(), handler, job.checkpoint)
    totals = spark.read.parquet(job.state).groupBy("tick").agg({"reviews": "sum"}).collect()
    got = _by_scope(jobs.read_output(spark, job).collect(), "tick")
    assert dict(map(tuple, totals))[0] == 4
    assert {t: rows for t, rows in got.items() if t} == {t: rows for t, rows in EXPECTED[(1, 1)].items() if t}


def test_micro_batch_report_counts_empty_files(feed):
    spark, landing, job = feed
    handler = batches.batch_lines(partial(job.manifest, spark), job.output)
    for t in range(8):
        _publish(landing, job.watch_dir, t)
        jobs.run_lines(spark, job, handler)
    got = {r["tick"]: (r["files"], r["lines"]) for r in batches.tick_contents(job.manifest(spark), jobs.read_output(spark, job)).collect()}
    assert got[2] == (1, 0)
    assert got[0] == (1, 3)
    assert got[5] == (1, 2)


def test_read_folder_keeps_names_and_blank_lines(spark):
    root = tempfile.mkdtemp(prefix="text-")
    os.makedirs(os.path.join(root, "a b"))
    with open(os.path.join(root, "a b", "x+y.jsonl"), "w") as f:
        f.write("one\n\nthree\n")
    open(os.path.join(root, "empty.jsonl"), "w").close()
    rows = sorted(tuple(r) for r in read_folder(spark, root).collect())
    assert rows == [("a b/x+y.jsonl", ""), ("a b/x+y.jsonl", "one"), ("a b/x+y.jsonl", "three")]


def test_wall_clock_service_ranks_each_batch_as_a_whole(feed):
    spark, landing, job = feed
    for t in range(8):
        _publish(landing, job.watch_dir, t)
    query = jobs.start_leaderboard_service(spark, job, "1 second", limit_pct=20, show=False)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    got = [(r["cuisine"], r["reviews"], r["neg_reviews"], r["net_points"]) for r in jobs.read_output(spark, job).orderBy("rank").collect()]
    # all eight ticks arrived before the first trigger, so one batch holds the 16 valid reviews
    # of three cuisines: floored threshold 5; A (1 negative of 7) passes a 20 % limit,
    # B (1 of 5, exactly 20 %) does not, C has 4 reviews
    assert got == [("A", 7, 1, 26)]


def test_posting_times_must_be_possible_and_in_utc(spark):
    times = ["2026-02-27T10:00:00Z", "2026-02-27T10:00:00+00:00", "2026-02-30T10:00:00Z", "2026-02-27T10:00:00+01:00", "soon", None]  # made up
    lines = [("a", json.dumps({"cuisine": str(i), "evaluation": None, "points": 1, "posted_at": t})) for i, t in enumerate(times)]
    got = event_time.posted_reviews(spark.createDataFrame(lines, "file_name string, value string")).collect()
    assert sorted(r["cuisine"] for r in got) == ["0", "1"] and len({r["posted_at"] for r in got}) == 1


def test_all_time_board_takes_late_files_and_replays_a_crashed_batch(feed, tmp_path):
    """Every tick's board equals that of the archive and all earlier ticks together, in whatever order the files come."""
    spark, landing, job = feed
    archive = [("A", None, 5)] * 3 + [("Z", "Negative", 2)] * 4 + [(None, None, 1)] * 6
    spark.createDataFrame(archive, "cuisine string, evaluation string, points bigint").write.parquet(f"{tmp_path}/archive")
    handler = jobs.running_handler(spark, job, f"{tmp_path}/archive", show=False)

    def crash_after_write(batch, batch_id):
        handler(batch, batch_id)
        raise RuntimeError("made-up failure after the batch wrote its output")

    for ticks in ((1, 0), (4,), (3, 2), (5, 6, 7)):  # tick 3 comes after tick 4
        for t in ticks:
            _publish(landing, job.watch_dir, t)
        if 3 in ticks:
            with pytest.raises(Exception, match="made-up failure"):
                jobs.run_lines(spark, job, crash_after_write)
        jobs.run_lines(spark, job, handler)
    jobs.finish_running(spark, job, show=False)
    got = _by_scope(jobs.read_output(spark, job).collect(), "tick")
    for tick in range(8):
        rows = archive + [(c, e, p) for b, c, e, p, n in BATCHES if b <= tick for _ in range(n)]
        kept = []
        for key in {r[0] for r in rows}:
            own = [r for r in rows if r[0] == key]
            bad = sum(r[1] == "Negative" for r in own)
            net = sum(-r[2] if r[1] == "Negative" else r[2] for r in own)
            if len(own) >= len(rows) // len({r[0] for r in rows}) and bad / len(own) * 100 < 10:
                kept.append((key, len(own), bad, net, net / len(own)))
        assert got.get(tick, []) == sorted(kept, key=lambda r: (-r[4], -r[1], r[0] or "")), tick
    assert [(r["tick"], r["value"]) for r in jobs.quarantine_report(spark, job).collect()] == [(5, "{'cuisine': 'B'}")]


@pytest.fixture()
def many_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def _many_cuisines(job, spark):
    """Made-up reviews of 60 cuisines, posted in one hour, as one file of tick 0."""
    with open(os.path.join(job.watch_dir, "many.jsonl"), "w", encoding="utf-8") as f:
        for i in range(60):
            f.write(json.dumps({"cuisine": f"C{i}", "evaluation": None, "points": 1, "posted_at": "2026-05-04T06:01:00Z"}) + "\n")
    spark.createDataFrame([("many.jsonl", 0)], "file_name string, tick bigint").write.mode("append").parquet(job.manifest_path)


def test_small_results_of_a_batch_are_not_spread_over_all_shuffle_partitions(feed, many_partitions):
    spark, _, job = feed
    _many_cuisines(job, spark)
    jobs.run_lines(spark, job, jobs.leaderboard_handler(spark, job, show=False))
    written = [f for f in os.listdir(f"{job.state}/tick=0/batch_id=0") if f.endswith(".parquet")]
    assert len(written) == 1 and spark.read.parquet(job.state).count() == 60


def test_posting_time_windows_keep_their_state_in_few_partitions(feed, many_partitions):
    spark, _, job = feed
    _many_cuisines(job, spark)
    jobs.run_event_time(spark, job)
    assert len([p for p in os.listdir(f"{job.checkpoint}/state/0") if p.isdigit()]) == 8
    assert event_time.latest_aggregates(spark, job.output).count() == 60
    assert spark.conf.get("spark.sql.shuffle.partitions") == "64"


def test_a_feed_query_takes_over_what_the_user_has_set(feed):
    spark, _, job = feed
    listing = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    assert int(feed_stream(spark, job.watch_dir).sparkSession.conf.get(listing)) > 100_000
    spark.conf.set(listing, "7")
    try:
        assert feed_stream(spark, job.watch_dir).sparkSession.conf.get(listing) == "7"
    finally:
        spark.conf.unset(listing)


def test_the_latest_tick_is_noted_by_one_task(spark, tmp_path):
    batches.note_latest_tick(spark, f"{tmp_path}/state", 0, 5)
    assert batches.latest_tick(spark, f"{tmp_path}/state", 0) == 5
    assert len([f for f in os.listdir(f"{tmp_path}/state_latest/batch_id=0") if f.startswith("part-")]) == 1


def test_one_open_stream_serves_all_runs_of_a_job_and_valid_text_is_not_cached(feed):
    spark, landing, job = feed
    lines = jobs.feed_lines(spark, job)  # opened before the first file is there
    handler = jobs.leaderboard_handler(spark, job, show=False)
    for t in range(8):
        _publish(landing, job.watch_dir, t)
        jobs.run_lines(spark, job, handler, lines)
    assert _by_scope(jobs.read_output(spark, job).collect(), "tick") == EXPECTED[(1, 1)]
    parsed = batches.parsed_lines(read_folder(spark, job.watch_dir))
    kept = batches.invalid_text_only(parsed).where("value is not null").select("value").collect()
    assert [r["value"] for r in kept] == ["{'cuisine': 'B'}"]


def test_a_summary_is_stored_and_its_ticks_are_noted_by_one_write(spark, tmp_path):
    rows = [(t, "A", None, 1) for t in (3, 1, 3)]
    reviews = spark.createDataFrame(rows, "tick bigint, cuisine string, evaluation string, points bigint")
    spark.sparkContext.setJobGroup("store", "one summary")
    try:
        assert batches.store_summary(reviews, f"{tmp_path}/state", 0) == [1, 3]
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("store")) <= 2  # the shuffle and the write
        assert batches.store_summary(reviews.limit(0), f"{tmp_path}/state", 1) == []
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
