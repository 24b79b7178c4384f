"""Feed jobs as services: late manifests, backlogs and closing windows, on made-up reviews."""

import json
import os
import threading
import time

import pytest

from plateboard.__main__ import main
from plateboard.sources.ingest import parse_lines, utc_time
from plateboard.streaming import jobs
from plateboard.streaming.retention import TOO_LATE
from plateboard.streaming.runner import keep_running

LINE = json.dumps({"cuisine": "A", "evaluation": "Positive", "points": 5})


def _deliver(folder, names):
    os.makedirs(folder, exist_ok=True)
    for name in names:
        with open(f"{folder}/{name}", "w") as f:
            f.write(f"{LINE}\n" * 3)


def _list_files(spark, manifest, names, tick=0):
    rows = [(name, tick + i) for i, name in enumerate(names)]
    spark.createDataFrame(rows, "file_name string, tick long").coalesce(1).write.mode("append").parquet(manifest)


def _ticks(spark, job):
    return sorted(tuple(r) for r in jobs.read_output(spark, job, schema="cuisine string, reviews long, tick long").select("tick", "reviews").collect())


def test_a_service_goes_on_once_a_missing_file_is_listed(spark, tmp_path):
    job = jobs.FeedJob(f"{tmp_path}/in", f"{tmp_path}/manifest", f"{tmp_path}/work")
    _deliver(job.watch_dir, ["a", "b"])
    _list_files(spark, job.manifest_path, ["a"])
    started = []

    def start():
        started.append(jobs.start_lines(spark, job, jobs.leaderboard_handler(spark, job, show=False)))
        return started[-1]

    service = threading.Thread(target=keep_running, args=(start, 0.2), daemon=True)
    service.start()
    deadline = time.time() + 90
    while len(started) < 2 and time.time() < deadline:
        time.sleep(0.1)
    assert len(started) >= 2 and _ticks(spark, job) == []
    _list_files(spark, job.manifest_path, ["b"], tick=1)
    while len(_ticks(spark, job)) < 2 and time.time() < deadline:
        time.sleep(0.5)
    while service.is_alive() and time.time() < deadline:
        started[-1].stop()
        service.join(1)
    assert _ticks(spark, job) == [(0, 3), (1, 3)] and not service.is_alive()


def test_a_backlog_is_cut_into_batches_with_the_same_result(spark, tmp_path):
    names = [f"f{i}" for i in range(5)]
    _deliver(f"{tmp_path}/in", names)
    _list_files(spark, f"{tmp_path}/manifest", names)
    results = []
    for max_files, batches in ((None, 1), (2, 3)):
        job = jobs.FeedJob(f"{tmp_path}/in", f"{tmp_path}/manifest", f"{tmp_path}/work{max_files}", max_files)
        jobs.run_lines(spark, job, jobs.leaderboard_handler(spark, job, show=False))
        assert len([n for n in os.listdir(f"{job.checkpoint}/commits") if n.isdigit()]) == batches
        results.append(_ticks(spark, job))
    assert results[0] == results[1] == [(i, 3) for i in range(5)]


def test_windows_command_closes_the_last_window(spark, tmp_path):
    """The last tick brings no valid review."""
    _deliver(f"{tmp_path}/in", ["a"])
    open(f"{tmp_path}/in/b", "w").close()
    _list_files(spark, f"{tmp_path}/manifest", ["a", "b"])
    main(["windows", "--watch", f"{tmp_path}/in", "--manifest", f"{tmp_path}/manifest", "--result", f"{tmp_path}/w", "--size", "2", "--slide", "2", "--once"])
    assert [tuple(r) for r in spark.read.parquet(f"{tmp_path}/w/output").select("window_end", "reviews").collect()] == [(1, 3)]


def test_repeated_keys_need_no_session_setting(spark):
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    line = '{"cuisine": "A", "points": 1, "points": 2, "evaluation": null, "x": {"y": 1, "y": 2}}'
    row = parse_lines(spark.createDataFrame([(line,)], "value string")).first()
    assert (row["reason"], row["points"]) == (None, 2)


@pytest.mark.parametrize(("text", "valid"), [("2026-05-04T10:00Z", True), ("2026-05-04T10:00+00:00", True), ("2026-05-04T10:00:07.5Z", True), ("2026-05-04T10Z", False), ("2026-05-04T25:00Z", False)])
def test_posting_times_may_lack_seconds(spark, text, valid):
    df = spark.createDataFrame([(text,)], "t string")
    assert (df.select(utc_time(df["t"]).alias("t")).first()["t"] is not None) == valid


def test_event_batches_before_the_first_window_are_ranked(spark, tmp_path):
    from plateboard.plans import events

    rows = [("2023-12-20 00:00:00", 1, "view", '{"k": 3}'), ("2024-01-02 00:00:00", 1, "view", '{"k": 4}'), (None, 1, "view", '{"k": 5}')]
    table = spark.createDataFrame(rows, "ts string, user_id long, event_type string, props string")
    table.withColumn("ts", table["ts"].cast("timestamp_ntz")).write.parquet(f"{tmp_path}/events.parquet")
    assert sorted(r["batch_id"] for r in events.events_batch_leaderboard(spark, str(tmp_path)).collect()) == [-6, 1]


def _numbers(folder):
    return sorted(int(n.split("=")[1]) for n in os.listdir(folder) if "=" in n)


def test_window_state_stays_bounded_and_very_late_reviews_are_kept_aside(spark, tmp_path):
    """Windows of two ticks, of which every other brings a file, at most one tick late; the process is restarted after tick 6."""
    job = jobs.FeedJob(f"{tmp_path}/in", f"{tmp_path}/manifest", f"{tmp_path}/work")
    new_handler = lambda: jobs.window_handler(spark, job, 2, 1, show=False, late_ticks=1)
    handler = new_handler()
    for tick in range(0, 16, 2):
        handler = new_handler() if tick == 8 else handler
        _deliver(job.watch_dir, [f"f{tick}"])
        _list_files(spark, job.manifest_path, [f"f{tick}"], tick)
        jobs.run_lines(spark, job, handler)
    # The ended process left the ticks that were open; of its own the new one keeps what late files may need.
    assert _numbers(job.state) == [2, 4, 6, 10, 12, 14] and _numbers(f"{job.state}_latest") == [2, 3, 6, 7]
    boards = lambda: sorted((r["window_end"], r["reviews"]) for r in jobs.read_output(spark, job).select("window_end", "reviews").collect())
    assert boards() == [(end, 3) for end in range(15)]

    _deliver(job.watch_dir, ["late", "too-late"])
    spark.createDataFrame([("late", 13), ("too-late", 12)], "file_name string, tick long").write.mode("append").parquet(job.manifest_path)

    def crash_after_write(batch, batch_id):
        handler(batch, batch_id)
        raise RuntimeError("made-up failure after the batch wrote its output")

    with pytest.raises(Exception, match="made-up failure"):
        jobs.run_lines(spark, job, crash_after_write)
    jobs.run_lines(spark, job, new_handler())
    assert boards() == [*((end, 3) for end in range(13)), (13, 6), (14, 6)]
    aside = jobs.quarantine_report(spark, job).collect()
    assert [(r["file_name"], r["tick"], r["value"], r["reason"]) for r in aside] == [("too-late", 12, LINE, TOO_LATE)] * 3
