"""Vector operators and connected components against brute force on small made-up vectors."""

from collections import Counter

import numpy as np
import pytest

from plateboard.llm import embedding_dedup, nearest
from plateboard.llm.components import connected_components

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    base = rng.standard_normal((150, 16)).astype(np.float32)
    near = base[:40] + 0.02 * rng.standard_normal((40, 16)).astype(np.float32)
    vectors = [*base, *near, *near[:5], *near[:5]]
    out = [(i, v.tolist(), i % 150 % 3) for i, v in enumerate(vectors)]
    return out + [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, out[0][1], None), out[7]]


def test_components(spark):
    links = spark.createDataFrame([(1, 2), (3, 2), (3, 4), (9, 8), (8, 9), (5, 5)], "a long, b long")
    assert sorted(map(tuple, connected_components(links).collect())) == [(1, 1), (2, 1), (3, 1), (4, 1), (8, 8), (9, 8)]
    assert connected_components(links.limit(0)).count() == 0


@pytest.mark.parametrize("block", [512, 4])
def test_vector_links_match_brute_force(spark, rows, block, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    usable = [v is not None and bool(np.isfinite(v).all() and np.any(v)) for _, v, _ in rows]
    unit = np.array([np.array(v) / np.linalg.norm(v) if u else np.zeros(16) for (_, v, _), u in zip(rows, usable, strict=True)])
    label = np.array([-1 - i if x is None else x for i, (_, _, x) in enumerate(rows)])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    least = np.array([r[0] for r in rows])
    for _ in rows:
        least = np.minimum(least, np.where(linked, least[None, :], 1 << 60).min(axis=1))
    got = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter((r.vec_id, r.n_links, r.component_id) for r in got) == Counter(zip((r[0] for r in rows), linked.sum(axis=1).tolist(), least.tolist(), strict=True))
    assert embedding_dedup.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_nearest_vectors_reach_recall(spark, rows):
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = nearest.nearest_vectors(vectors, vectors.where("vec_id % 10 = 0"), 5).collect()
    good = [(i, np.array(v)) for i, v, _ in rows if v is not None and np.isfinite(v).all() and np.any(v)]
    hits = total = 0
    for query in {r.query_id for r in got}:
        own = next(v for i, v in good if i == query)
        want = sorted((-float((v * own).sum()), i) for i, v in good if i != query)[:5]
        found = sorted((r.rank, r.vec_id) for r in got if r.query_id == query)
        hits, total = hits + len({i for _, i in want} & {i for _, i in found}), total + len({i for _, i in want})
        assert [rank for rank, _ in found] == [1, 2, 3, 4, 5]
    assert hits / total >= 0.9
    assert nearest.nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0
