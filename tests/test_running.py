"""The all-time leaderboard and its changes, on a made-up feed."""

import json
import os

from plateboard.streaming import jobs


def _deliver(spark, job, name, tick, lines):
    spark.createDataFrame([(name, tick)], "file_name string, tick long").coalesce(1).write.mode("append").parquet(job.manifest_path)
    os.makedirs(job.watch_dir, exist_ok=True)
    with open(f"{job.watch_dir}/{name}", "w") as f:
        f.writelines(f"{line}\n" for line in lines)


def _reviews(cuisine, points, n=1):
    return [json.dumps({"cuisine": cuisine, "evaluation": None, "points": points})] * n


def test_every_listed_tick_gets_a_board_and_its_changes(spark, tmp_path):
    job = jobs.FeedJob(f"{tmp_path}/in", f"{tmp_path}/manifest", f"{tmp_path}/work")
    spark.createDataFrame([("A", None, 5), ("B", None, 4)], "cuisine string, evaluation string, points long").write.parquet(f"{tmp_path}/archive")
    handler = jobs.running_handler(spark, job, f"{tmp_path}/archive", show=False, changes=True)

    _deliver(spark, job, "first", 0, _reviews("A", 5))
    jobs.run_lines(spark, job, handler)
    _deliver(spark, job, "third", 4, _reviews(None, 9, 3))
    jobs.run_lines(spark, job, handler)
    _deliver(spark, job, "late", 2, ["no review"])  # listed after a later tick was ranked, without a valid line
    jobs.run_lines(spark, job, handler)
    _deliver(spark, job, "last", 5, [])
    jobs.run_lines(spark, job, handler)
    jobs.finish_running(spark, job, show=False, changes=True)

    boards = {(r["tick"], r["rank"], r["cuisine"]) for r in jobs.read_output(spark, job).collect()}
    assert boards == {(0, 1, "A"), (0, 2, "B"), (2, 1, "A"), (2, 2, "B"), (4, 1, None), (4, 2, "A"), (5, 1, None), (5, 2, "A")}
    changes = {tuple(r) for r in jobs.read_changes(spark, job).collect()}
    assert changes == {(4, None, None, 1), (4, "A", 1, 2), (4, "B", 2, None)}
