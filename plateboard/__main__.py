"""Command line: ``python -m plateboard COMMAND --help``.

``leaderboard`` reads reviews (a Parquet table, or a folder of JSON-lines files
with ``--format jsonl``), writes the full ranked list of qualified cuisines to the
result folder as JSON lines and prints the ten best rows.  With JSON-lines
input, invalid lines are written to ``--quarantine`` (default: beside the
result folder) instead of failing the run, unless ``--strict`` is given.

``stream`` watches a folder of JSON-lines files and ranks every micro-batch, and
``windows`` the last ``--size`` of them every ``--slide``.  With ``--manifest``, a
table of file names and ticks, ticks take the place of micro-batches.  Both run until
stopped, or with ``--once`` until all files in the folder are done.  A running query that
fails, for example over a file that the manifest does not list yet, is started again.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from plateboard.functions.scoring import DEFAULT_LIMIT_PCT, DEFAULT_TOP_K
from plateboard.operators import sinks
from plateboard.operators.leaderboard import leaderboard
from plateboard.operators.summary import EXACT, FLOOR
from plateboard.sources.ingest import parse_lines, quarantine, require_valid, valid_reviews
from plateboard.streaming import jobs
from plateboard.streaming.runner import keep_running
from plateboard.streaming.source import read_folder


def _args(argv=None):
    p = argparse.ArgumentParser(prog="plateboard")
    sub = p.add_subparsers(dest="command", required=True)
    lb = sub.add_parser("leaderboard", help="rank cuisines of a review dataset")
    lb.add_argument("--input", required=True)
    lb.add_argument("--result", required=True)
    lb.add_argument("--limit", type=float, default=DEFAULT_LIMIT_PCT, help="negative-share limit in percent")
    lb.add_argument("--format", choices=("parquet", "jsonl"), default="parquet")
    lb.add_argument("--threshold", choices=(EXACT, FLOOR), default=EXACT)
    lb.add_argument("--quarantine", default=None)
    lb.add_argument("--strict", action="store_true", help="fail on the first invalid JSON line")
    lb.set_defaults(run=rank_reviews)
    stream = sub.add_parser("stream", help="rank every micro-batch of a watched folder")
    windows = sub.add_parser("windows", help="rank windows of micro-batches of a watched folder")
    windows.add_argument("--size", type=int, default=4, help="micro-batches in a window")
    windows.add_argument("--slide", type=int, default=4, help="micro-batches between the ends of two windows")
    windows.add_argument("--late-ticks", type=int, default=None, help="how many ticks late a file may come; older state is removed (default: any number)")
    for live in (stream, windows):
        live.add_argument("--watch", required=True, help="folder where the files land")
        live.add_argument("--result", required=True, help="work folder: output, quarantine, state and checkpoint")
        live.add_argument("--manifest", default=None)
        live.add_argument("--interval", default="3 seconds", help="time between micro-batches")
        live.add_argument("--limit", type=float, default=DEFAULT_LIMIT_PCT, help="negative-share limit in percent")
        live.add_argument("--max-files", type=int, default=None, help="files that a micro-batch takes at most, to cut a backlog")
        live.add_argument("--retry", type=float, default=10, help="seconds before a failed query is started again")
        live.add_argument("--once", action="store_true")
        live.set_defaults(run=rank_stream)
    for command in (lb, stream, windows):
        command.add_argument("--checkpoint-dir", default=None, help="used only when spark.checkpoint.dir is unset")
    return p.parse_args(argv)


def main(argv=None) -> None:
    a = _args(argv)
    spark = SparkSession.builder.appName("plateboard").getOrCreate()
    if not spark.conf.get("spark.checkpoint.dir", None):
        ckpt = a.checkpoint_dir or a.result.rstrip("/") + "_checkpoints"
        spark.conf.set("spark.checkpoint.dir", ckpt)
        spark.sparkContext.setCheckpointDir(ckpt)
    a.run(spark, a)


def rank_stream(spark: SparkSession, a: argparse.Namespace) -> None:
    job = jobs.FeedJob(a.watch, a.manifest, a.result.rstrip("/"), a.max_files)
    if a.command == "windows":
        handler = jobs.window_handler(spark, job, a.size, a.slide, a.limit, late_ticks=a.late_ticks)
    else:
        handler = jobs.leaderboard_handler(spark, job, a.limit)
    if a.once:
        jobs.run_lines(spark, job, handler)
        if a.command == "windows":
            jobs.finish_windows(spark, job, a.size, a.slide, a.limit)
    else:
        keep_running(lambda: jobs.start_lines(spark, job, handler, a.interval), a.retry)


def rank_reviews(spark: SparkSession, a: argparse.Namespace) -> None:
    if a.format == "parquet":
        reviews = spark.read.parquet(a.input).select("cuisine", "evaluation", "points")
    else:
        parsed = parse_lines(read_folder(spark, a.input))
        if a.strict:
            reviews = require_valid(parsed)
        else:
            q = a.quarantine or a.result.rstrip("/") + "_quarantine"
            quarantine(parsed, ("file_name", "value")).write.mode("overwrite").parquet(q)
            reviews = valid_reviews(parsed)
        reviews = reviews.select("cuisine", "evaluation", "points")
    ranked = leaderboard(reviews, "cuisine", (), a.threshold, a.limit, None)
    sinks.write_json_lines(ranked, a.result)
    sinks.preview(ranked, DEFAULT_TOP_K)


if __name__ == "__main__":
    main()
