"""Leaderboard rules against a brute-force Python version on generated reviews."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from plateboard.operators.leaderboard import leaderboard
from plateboard.operators.summary import EXACT, FLOOR

KEYS = st.sampled_from(["Thai", "thai", "Thai ", "Café", "Café", "", None, "Zz"])
LABELS = st.sampled_from(["Negative", "negative", "Negative ", "Positive", None, "Mixed"])
REVIEWS = st.lists(st.tuples(KEYS, LABELS, st.integers(-50, 5000)), min_size=0, max_size=60)


def brute_force(rows, threshold_mode, limit, k):
    summary = {}
    for c, e, p in rows:
        s = summary.setdefault(c, [0, 0, 0])
        s[0] += 1
        if e == "Negative":
            s[1] += 1
            s[2] -= p
        else:
            s[2] += p
    if not summary:
        return []
    total = sum(v[0] for v in summary.values())
    thr = total / len(summary) if threshold_mode == EXACT else total // len(summary)
    q = [(c, *v, v[2] / v[0]) for c, v in summary.items() if v[0] >= thr and v[1] / v[0] * 100 < limit]

    def key(r):
        c = r[0]
        return (-r[4], -r[1], c is not None, (c or "").encode("utf-8"))

    q.sort(key=key)
    return [(*r, i + 1) for i, r in enumerate(q[:k])]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=REVIEWS, mode=st.sampled_from([EXACT, FLOOR]), limit=st.sampled_from([0, 10, 29, 50, 101]), k=st.integers(0, 4))
def test_leaderboard_equals_brute_force(spark, rows, mode, limit, k):
    df = spark.createDataFrame(rows, "cuisine string, evaluation string, points bigint").repartition(3)
    got = [tuple(r) for r in leaderboard(df, threshold=mode, limit_pct=limit, k=k).orderBy("rank").collect()]
    want = brute_force(rows, mode, limit, k)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:4] == w[:4] and g[5] == w[5] and math.isclose(g[4], w[4])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=REVIEWS)
def test_exact_qualified_set_within_floored_one(spark, rows):
    df = spark.createDataFrame(rows, "cuisine string, evaluation string, points bigint")
    exact = {r["cuisine"] for r in leaderboard(df, threshold=EXACT, k=None).collect()}
    floored = {r["cuisine"] for r in leaderboard(df, threshold=FLOOR, k=None).collect()}
    assert exact <= floored
