"""The command-line jobs on small made-up inputs."""

import json
import os
import tempfile

import pytest

from plateboard.__main__ import main


def test_leaderboard_command_on_json_lines(spark, capsys):
    root = tempfile.mkdtemp(prefix="cli-")
    folder = os.path.join(root, "in")
    os.makedirs(folder)
    # made-up reviews: A qualifies, B has too many negatives, one line is broken
    rows = [{"cuisine": "A", "evaluation": "Positive", "points": 5}] * 9 + [
        {"cuisine": "B", "evaluation": "Negative", "points": 3}
    ] * 3 + [{"cuisine": "B", "evaluation": "Positive", "points": 9}] * 6
    with open(os.path.join(folder, "part-1.jsonl"), "w") as f:
        f.write("".join(json.dumps(r) + "\n" for r in rows))
        f.write("{'cuisine': 'A'}\n")
    result = os.path.join(root, "board")
    main(["leaderboard", "--input", folder, "--format", "jsonl", "--result", result])
    written = [json.loads(line) for name in os.listdir(result) if name.endswith(".json") for line in open(os.path.join(result, name))]
    assert written == [{"cuisine": "A", "reviews": 9, "neg_reviews": 0, "net_points": 45, "avg_points": 5.0, "rank": 1}]
    assert "A" in capsys.readouterr().out
    bad = spark.read.parquet(result + "_quarantine").collect()
    assert [r["value"] for r in bad] == ["{'cuisine': 'A'}"]


# Made-up reviews: only A has enough reviews and few negative ones.
REVIEWS = [("A", "Positive", 5)] * 9 + [("B", "Negative", 3)] * 3 + [("B", "Positive", 9)] * 5
BOARD = [{"cuisine": "A", "reviews": 9, "neg_reviews": 0, "net_points": 45, "avg_points": 5.0, "rank": 1}]


def _lines(path, reviews):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.writelines(json.dumps(dict(zip(("cuisine", "evaluation", "points"), r, strict=True))) + "\n" for r in reviews)


def _written(folder):
    return [json.loads(line) for name in os.listdir(folder) if name.endswith(".json") for line in open(os.path.join(folder, name))]


def test_leaderboard_command_on_parquet(spark, tmp_path):
    spark.createDataFrame(REVIEWS, "cuisine string, evaluation string, points long").write.parquet(f"{tmp_path}/reviews")
    main(["leaderboard", "--input", f"{tmp_path}/reviews", "--result", f"{tmp_path}/board"])
    assert _written(f"{tmp_path}/board") == BOARD


def test_strict_takes_clean_lines_and_fails_on_others(spark, tmp_path):
    _lines(f"{tmp_path}/in/a.jsonl", REVIEWS)
    command = ["leaderboard", "--input", f"{tmp_path}/in", "--format", "jsonl", "--strict", "--result"]
    main([*command, f"{tmp_path}/board"])
    assert _written(f"{tmp_path}/board") == BOARD
    _lines(f"{tmp_path}/in/b.jsonl", [("A", "Positive", 2.5)])
    with pytest.raises(Exception, match="invalid feed line b.jsonl"):
        main([*command, f"{tmp_path}/none"])
    assert not os.path.exists(f"{tmp_path}/none")


def test_stream_commands_rank_batches_and_windows_of_batches(spark, tmp_path):
    """Each run with --once is a micro-batch of its own; the second run stops in the middle of a window."""
    halves = [REVIEWS[:6], REVIEWS[6:]]
    for i, reviews in enumerate(halves):
        _lines(f"{tmp_path}/in/{i}.jsonl", reviews)
        main(["stream", "--watch", f"{tmp_path}/in", "--result", f"{tmp_path}/batches", "--once"])
        main(["windows", "--watch", f"{tmp_path}/in", "--result", f"{tmp_path}/windows", "--size", "2", "--slide", "2", "--once"])
    batches = spark.read.parquet(f"{tmp_path}/batches/output").select("tick", "cuisine", "reviews").collect()
    assert [tuple(r) for r in batches] == [(0, "A", 6)]
    windows = spark.read.parquet(f"{tmp_path}/windows/output").select("window_end", *BOARD[0]).collect()
    assert [r.asDict() for r in windows] == [{"window_end": 1, **BOARD[0]}]
