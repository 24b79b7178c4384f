"""Corpus operators against plain Python on small made-up documents with odd rows."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plateboard.llm import mixing, quality, sentencepiece_codec, sharding, simhash, substring_dedup, token_files, toxicity
from plateboard.llm.common import PieceCache

SCHEMA = "doc_id long, text string, source string, slot string"
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def made_up_documents():
    """Random words with copies, near copies, shared passages, nulls, repeated rows and one long text."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, rows = text(70), []
    for i in range(60):
        rows.append((i, text(rng.randint(0, 120)), f"s{i % 4}", "x"))
    rows += [(60 + i, f"{text(20)}\n{passage}  {text(10 * i)}", "s1", "x") for i in range(5)]
    rows += [(70 + i, rows[3][1] + " end" * i, "s2", "x") for i in range(3)]
    rows += [(80, text(9000), "s0", None), (81, None, "s0", None), (82, "", None, None), (None, passage, None, None)]
    return rows + [rows[62], rows[62], (63, text(60), "s9", "x")]


ROWS = made_up_documents()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_file_round_trip(spark, docs, empty, tmp_path):
    file = f"{TOKENIZERS}/byte_bpe_50k.json"
    token_files.write_token_file(docs, f"{tmp_path}/ids", file, 2)
    got = token_files.read_token_file(spark, f"{tmp_path}/ids").orderBy("start").collect()
    plain = Tokenizer.from_file(file)
    want = Counter((i, tuple(plain.encode(t or "", add_special_tokens=False).ids + [2])) for i, t, *_ in ROWS)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in got) == want
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1].tolist()]
    whole = np.concatenate([np.frombuffer(r.ids, "<u4") for r in got])
    for start, stop in ((0, 5), (len(whole) // 2 - 900, len(whole) // 2 + 900), (len(whole) - 3, len(whole) + 9), (7, 7)):
        assert token_files.read_ids(spark, f"{tmp_path}/ids", start, stop).tolist() == whole[start:stop].tolist()
    token_files.write_token_file(empty, f"{tmp_path}/none", file, 2)
    assert token_files.read_token_file(spark, f"{tmp_path}/none").count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_read_from_any_place(bits):
    ids = np.random.default_rng(1).integers(0, 1 << bits, 1000).astype(np.uint32)
    packed = token_files.pack_ids(ids, bits)
    assert len(packed) == -(-1000 * bits // 8)
    assert (token_files.unpack_ids(packed, bits, 333, 777) == ids[333:777]).all()


def test_shards_only_give_to_a_new_shard(docs, empty):
    got = sharding.shard_documents(docs, "doc_id", 5).withColumn("grown", sharding.shard_of("doc_id", 6)).collect()
    assert len(got) == len(ROWS) and all(r.grown in (r.shard, 5) for r in got)
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(empty, "doc_id", 5).count() == 0


def test_repeated_passages_match_brute_force(docs, empty):
    n, last = 12, 1 << 63
    first = {}
    for i, t, *_ in ROWS:
        words = (t or "").encode().split()
        for at in range(len(words) - n + 1):
            key = tuple(words[at : at + n])
            first[key] = min(first.get(key, last), last if i is None else i)
    want = Counter()
    for i, t, *_ in ROWS:
        words = (t or "").encode().split()
        gone = {w for at in range(len(words) - n + 1) if first[tuple(words[at : at + n])] < (last if i is None else i) for w in range(at, at + n)}
        want[(i, len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode())] += 1
    got = Counter((r.doc_id, r.n_words, r.n_removed, r.kept) for r in substring_dedup.remove_repeats(docs, n).collect())
    assert got == want and any(k[2] for k in want)
    assert substring_dedup.remove_repeats(empty, n).count() == 0


def test_near_duplicates_match_brute_force(docs, empty, monkeypatch):
    prints = [simhash.fingerprint(t or "", 3) for _, t, *_ in ROWS]
    group = list(range(len(ROWS)))
    for a in range(len(ROWS)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((ROWS[i][0] for i in range(len(ROWS)) if group[i] == g and ROWS[i][0] is not None), default=None) for g in group}
    want = Counter((row[0], least[g]) for row, g in zip(ROWS, group, strict=True))
    for tree_size in (1_000, 1):  # 1: every group goes through shared neighbours
        monkeypatch.setattr(simhash, "TREE_SIZE", tree_size)
        assert Counter((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()) == want
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))
    assert simhash.without_near_duplicates(empty).count() == 0


def test_mix_meets_targets(docs, empty):
    sizes = Counter()
    for _, t, source, _ in ROWS:
        sizes[source] += len((t or "").split())
    mixed = mixing.mixed_documents(docs)
    taken = Counter()
    for r in mixed.collect():
        taken[r.source] += len(r.text.split())
    plan = {r.source: r.target for r in mixing.source_plan(mixing.placed_documents(docs).groupBy("source").agg({"size": "sum"}).withColumnRenamed("sum(size)", "source_size")).collect()}
    assert mixed.columns == docs.columns and sum(plan.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - plan[s]) <= mixing.BLOCK_WORDS and taken[s] <= 2 * sizes[s] for s in sizes)
    assert mixing.mixed_documents(empty).count() == 0


def test_permutation_hits_every_index_once():
    for size in (1, 2, 5, 64, 1000):
        got = mixing.permuted(np.arange(size), np.full(size, size), np.full(size, 99))
        assert sorted(got.tolist()) == list(range(size))


def test_pieces_equal_the_library(docs, empty):
    from sentencepiece import SentencePieceProcessor

    file = f"{TOKENIZERS}/piece_bpe_32k.model"
    library = SentencePieceProcessor(model_file=file)
    got = sentencepiece_codec.encode_documents(docs, file).collect()
    assert Counter((r.doc_id, tuple(r.ids)) for r in got) == Counter((i, tuple(library.encode(t or ""))) for i, t, *_ in ROWS)
    assert all(r.round_trip for r in got)
    assert sentencepiece_codec.encode_documents(empty, file).count() == 0


def _labelled(spark):
    """Made-up labels: bad documents repeat one word, toxic ones hold a made-up insult."""
    rng = random.Random(3)
    rows, marks = [], []
    for i in range(400):
        words = ["".join(rng.choices("abcdefg", k=rng.randint(2, 7))) for _ in range(rng.randint(30, 90))]
        bad, toxic = i % 5 == 0, i % 7 == 0
        words = words[:3] * 25 if bad else words
        rows.append((i, " ".join([*words, *["blorgface"] * (toxic * rng.randint(1, 4))]), "s", None))
        marks.append((i, int(not bad), int(toxic)))
    rows += [(None, None, None, None), (1000, "", None, None)]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([*marks, (None, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int"), marks


def test_quality_on_held_out_documents(spark, empty):
    docs, labels, marks = _labelled(spark)
    got = {r.doc_id: r.score for r in quality.scored(docs, labels).collect()}
    unseen = [(i, q) for i, q, _ in marks if zlib.crc32(str(i).encode()) % 5 == 0]
    assert len(got) == 402 and np.mean([(got[i] >= 0.3) == bool(q) for i, q in unseen]) > 0.95
    assert quality.good_documents(docs, labels).columns == docs.columns
    assert quality.good_documents(docs, labels.limit(0)).count() == docs.count()
    assert quality.good_documents(empty, labels).count() == 0


def test_toxic_documents_are_graded(spark, empty):
    docs, labels, marks = _labelled(spark)
    got = {r.doc_id: r for r in toxicity.graded(docs, labels.where("doc_id < 200")).collect()}
    assert all(got[i].toxic == bool(t) for i, _, t in marks)
    assert got[None].grade == 0 and max(r.grade for r in got.values()) == 2
    assert toxicity.graded(empty, labels).count() == 0


def test_operators_keep_the_callers_columns(spark, docs):
    """Columns named like helpers of the operators come back with their own values."""
    _, labels, _ = _labelled(spark)
    names = ["_id", "_text", "_part", "_n", "others", "n_words", "id"]
    mine = docs.where("doc_id is not null").select("*", *(F.concat(F.lit(n), F.col("doc_id").cast("string")).alias(n) for n in names))
    steps = [
        lambda d: quality.good_documents(d, labels), simhash.without_near_duplicates, mixing.mixed_documents,
        lambda d: substring_dedup.remove_repeats(d.drop("n_words"), 12).drop("n_words", "n_removed", "kept"),
        lambda d: sharding.shard_documents(d, "_part", 3).drop("shard"),
    ]
    for step in steps:
        got = step(mine)
        rows = got.collect()
        assert rows and set(got.columns) >= set(mine.columns) - {"n_words", "slot"}
        assert all(r[n] == f"{n}{r['doc_id']}" for r in rows for n in names if n in got.columns)


def test_mixed_passages_are_cut_from_their_documents(docs):
    texts = defaultdict(set)
    for doc_id, text, *_ in ROWS:
        texts[doc_id].add(text or "")
    assert all(any(r.text in t for t in texts[r.doc_id]) for r in mixing.mixed_documents(docs).collect())


def test_repeated_long_passages_match_brute_force(spark):
    """Windows of 50 words, which share seeds and are extended from them."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefg", k=rng.randint(1, 5))) for _ in range(200)]
    text = lambda n: rng.choices(words, k=n)
    passages = [text(n) for n in (49, 50, 51, 80, 200)]
    rows = []
    for i in range(60):
        passage = rng.choice(passages)
        cut = rng.randint(0, 10)
        rows.append((i, " ".join([*text(rng.randint(0, 60)), *passage[cut if i % 3 else 0 :], *text(rng.randint(0, 60))])))
    first = {}
    for i, t in rows:
        for at in range(len(t.split()) - 49):
            first.setdefault(tuple(t.split()[at : at + 50]), i)
    want = {}
    for i, t in rows:
        split = t.split()
        gone = {w for at in range(len(split) - 49) if first[tuple(split[at : at + 50])] < i for w in range(at, at + 50)}
        want[i] = (len(gone), " ".join(w for j, w in enumerate(split) if j not in gone))
    got = substring_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_removed, r.kept) for r in got} == want and sum(n > 0 for n, _ in want.values()) > 20


def test_fingerprint_bits_follow_the_majority_of_shingles():
    for text in ("one two three four FIVE six", "a b", "x", "é é é é"):
        words = text.replace("FIVE", "five").split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text, 3) == want


def test_piece_cache_stays_within_its_limit():
    """Texts without spaces, made up for the test, are pieces of their own that hardly recur."""
    cache = PieceCache(lambda pieces: [p[:1].ljust(4, b"\0") for p in pieces], limit=100_000)
    for i in range(50):
        pieces = [f"{i}-{j}".encode() * (1 + 40 * (j % 2)) for j in range(200)]
        ends = np.cumsum([len(p) for p in pieces])
        ids, count = cache.ids(np.frombuffer(b"".join(pieces), np.uint8), np.concatenate(([0], ends[:-1])))
        assert ids.tolist() == [p[0] for p in pieces] and set(count.tolist()) == {1}
        assert cache.held <= 100_000 and max(map(len, cache.known), default=0) <= PieceCache.LONGEST_KEPT
