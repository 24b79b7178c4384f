"""Exact duplicates, importance resampling and the filter audit against plain Python on small made-up documents."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from plateboard.llm import exact_dedup, filter_audit, importance

SCHEMA = "doc_id long, text string, lang string, digest string, score string, file string"


def made_up_documents():
    """Random words with copies that differ in white space, nulls, repeated rows and one very long word."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcDEéß9-#", k=rng.randint(1, 7))) for _ in range(150)]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice((3, 30, 250)))), rng.choice(("en", "fr", None)), "d", "s", "f") for i in range(80)]
    rows += [(100 + i, rows[4][1].replace(" ", "\n" + " " * i), "en", "d", "s", None) for i in range(4)]
    rows += [(110 + i, rows[i % 3][1], "fr", None, "s", "f") for i in range(9)]
    odd = [(130, None, "en"), (131, "", None), (132, " \t ", "fr"), (133, " ", "fr"), (None, rows[1][1], None), (None, "alone", "en"), (134, "ab" * 3000, "en")]
    return rows + [(*r, None, None, None) for r in odd] + [rows[2], rows[2]]


ROWS = made_up_documents()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _duplicate_groups(rows):
    """How often each (doc_id, doc_id that stays, rows in the group) occurs, and the number of groups."""
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub("[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    least = lambda ids: min((i for i in ids if i is not None), default=None)
    return Counter((i, least(ids), len(ids)) for ids in groups.values() for i in ids), len(groups)


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: F.substring(F.md5(text), 1, 1)], ids=["sha256", "clashing"])
def test_exact_duplicates_over_two_deliveries(spark, tmp_path, digest):
    path, schema = f"{tmp_path}/docs", spark.createDataFrame([], "doc_id long, text string").schema
    for rows in (ROWS[40:], ROWS[:40]):
        spark.createDataFrame(rows, SCHEMA).coalesce(2).write.mode("append").parquet(path)
        got = exact_dedup.exact_duplicates(spark, path, schema, f"{tmp_path}/registry", digest).collect()
        want, groups = _duplicate_groups(ROWS[40:] if rows == ROWS[40:] else ROWS)
        assert Counter((r.doc_id, r.keep_id, r.group_size) for r in got) == want
        assert sum(r.kept for r in got) == groups and all(r.doc_id == r.keep_id for r in got if r.kept)


def test_exact_duplicates_of_nothing(spark, empty, tmp_path):
    empty.write.parquet(f"{tmp_path}/docs")
    assert exact_dedup.exact_duplicates(spark, f"{tmp_path}/docs", empty.select("doc_id", "text").schema, f"{tmp_path}/registry").count() == 0
    assert spark.conf.get("spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB", None) != "256"


def _features(text):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
    return len(words), [" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]


def test_feature_buckets_hold_every_feature():
    texts = ["", "One two", "- -", "é9 É_x\x00y " * 3, "a" * 400 + " b"]
    words, found = importance.feature_buckets(texts)
    stop = np.cumsum(words)
    for text, a, b in zip(texts, stop - words, stop, strict=True):
        mine = found[:, a:b]
        n_words, features = _features(text)
        assert n_words == b - a and Counter(mine[mine >= 0].tolist()) == Counter(zlib.crc32(f.encode()) % importance.BUCKETS for f in features)


def test_importance_ranks_match_plain_python(spark, docs, empty):
    aims = ["abcde 9 abc", None, ROWS[0][1], ROWS[0][1]]
    target = spark.createDataFrame([(t,) for t in aims], "text string")
    bucket = lambda f: zlib.crc32(f.encode()) % 10_000
    each = [_features(r[1]) for r in ROWS]
    have, want = Counter(bucket(f) for _, fs in each for f in fs), Counter(bucket(f) for t in aims for f in _features(t)[1])
    own, aim = have.total() + 10_000, want.total() + 10_000
    gain = {b: math.floor(1000 * math.log((want[b] + 1) * own / ((have[b] + 1) * aim))) for b in have}
    expected, taking_part = [], []
    for (doc_id, *_), (n_words, features) in zip(ROWS, each, strict=True):
        h = int(hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[bucket(f)] for f in features)
        expected.append((doc_id, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
        if n_words >= 20:
            taking_part.append((-expected[-1][3], doc_id is None, doc_id))
    got = importance.importance_ranks(docs, target, draw_pct=30).collect()
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in got) == Counter(expected)
    drawn = sorted(taking_part)[: 30 * len(taking_part) // 100]
    assert [r.doc_id for r in sorted((r for r in got if r.rank), key=lambda r: r.rank)] == [d[2] for d in drawn]
    texts = importance.drawn_documents(docs, target, draw_pct=30)
    assert texts.columns == docs.columns and {r.doc_id for r in texts.collect()} == {d[2] for d in drawn}
    assert importance.importance_ranks(empty, target).count() == 0
    assert importance.importance_ranks(docs, empty).count() == len(ROWS)


def test_filter_audit_matches_plain_python(spark, docs, empty):
    marks = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 120, 3)}
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()] + [(7, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    first, parts = {}, defaultdict(list)
    for doc_id, text, *_ in ROWS:
        if doc_id is not None:
            first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    for doc_id, text, lang, *_ in ROWS:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        earlier = text in first and (doc_id is None or first[text] < doc_id)
        fails = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), bool(re.search("[#$%&*|]", text)), earlier)
        parts[lang or ""].append(({x for x, f in zip("ABCDE", fails, strict=True) if f}, *marks.get(doc_id, (0, 0))))
    want, total = {}, Counter()
    for part, rows in parts.items():
        for order in permutations("ABCDE"):
            for step, letter in enumerate(order, 1):
                before = set(order[: step - 1])
                gone = [r for r in rows if letter in r[0] and not r[0] & before]
                total[part, letter] += len(gone)
                want[part, "".join(order), step] = (
                    sum(not r[0] & {*before, letter} for r in rows), len(gone), sum(letter in r[0] and bool(r[0] & before) for r in rows),
                    sum(r[0] == {letter} for r in rows), sum(r[1] for r in gone), sum(r[2] for r in gone),
                )
    got = filter_audit.audit(docs, labels, "lang").collect()
    assert len(got) == len(want) == 120 * 5 * 3
    for r in got:
        assert tuple(r)[3:9] == want[r.part, r.filter_order, r.step]
        assert r.shapley == total[r.part, r.filter_order[r.step - 1]]
    assert filter_audit.audit(empty, labels, "lang").count() == 0
