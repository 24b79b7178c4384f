"""Shares of random redraws, against redraws made review by review."""

import random
from collections import defaultdict

from plateboard.operators.stability import leaderboard_shares

SCHEMA = "cuisine string, evaluation string, points long"


def _board(rows, limit_pct, k):
    sums = defaultdict(lambda: [0, 0, 0])
    for cuisine, evaluation, points in rows:
        bad = evaluation == "Negative"
        sums[cuisine][0] += 1
        sums[cuisine][1] += bad
        sums[cuisine][2] += -points if bad else points
    threshold = len(rows) / len(sums)
    able = [(-net / n, -n, c is not None, c or "", c) for c, (n, neg, net) in sums.items() if n >= threshold and neg / n * 100 < limit_pct]
    return [row[-1] for row in sorted(able)[:k]]


def test_shares_equal_those_of_redrawn_reviews(spark):
    rng = random.Random(1)
    kinds = [("Thai", 6), (None, 6), ("", 5), ("Greek", 5), ("rare", 5), ("Italian", 4)]
    rows = []
    for (cuisine, middle), n in zip(kinds, (40, 25, 22, 30, 2, 60)):
        rows += [(cuisine, rng.choice(["Negative", None] + ["Positive"] * 18), middle + rng.randint(-3, 3)) for _ in range(n)]
    got = {r["cuisine"]: r for r in leaderboard_shares(spark.createDataFrame(rows, SCHEMA), 10, 2).collect()}

    draws = 4000
    first, among = defaultdict(int), defaultdict(int)
    for _ in range(draws):
        board = _board(rng.choices(rows, k=len(rows)), 10, 2)
        for place, cuisine in enumerate(board):
            among[cuisine] += 1
            first[cuisine] += place == 0
    assert set(got) == {c for c, _ in kinds}
    board = _board(rows, 10, 2)
    for cuisine, row in got.items():
        assert row["rank"] == (board.index(cuisine) + 1 if cuisine in board else None)
        assert abs(row["top_ten_share"] - among[cuisine] / draws) < 0.05
        assert abs(row["first_share"] - first[cuisine] / draws) < 0.05
    assert sum(r["top_ten_share"] for r in got.values()) <= 2


def test_no_reviews_give_no_rows(spark):
    assert leaderboard_shares(spark.createDataFrame([], SCHEMA), redraws=10).collect() == []
