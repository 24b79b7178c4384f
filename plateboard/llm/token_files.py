"""Token-id files: documents as one stream of ids, each id in the fewest bits the vocabulary needs.

A file set is a Parquet folder.  Each row is a block: the packed ids of whole
documents, the position of its first id in its part (``first_id``), and the ids
and lengths of its documents.  Any range of ids is read by finding its block
through ``part`` and ``first_id`` and unpacking only the bytes that hold it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from plateboard.llm.common import PieceCache, read_table, text_batches
from plateboard.operators.storage import fresh_dir

#: A block is closed once it holds this many ids.
BLOCK_IDS = 65_536
#: Begins with a space and ends with a character that is surely not white space: the next such piece is cut from it.
SPACED_WORD = re.compile(rb" .*(?:[!-~]|[\xC3-\xDF][\x80-\xBF])", re.DOTALL)

#: Kinds of bytes, for finding where byte-level tokenizers always cut.
LETTER, MARK, APOSTROPHE, SPACE, BREAK, WIDE_START, WIDE = range(7)
KINDS = np.full(256, WIDE, np.uint8)
KINDS[:0x80] = MARK
KINDS[0xC3:0xE0] = WIDE_START  # begins a two-byte character that is not white space
KINDS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = LETTER
KINDS[0x27], KINDS[0x20], KINDS[0x09:0x0E] = APOSTROPHE, SPACE, BREAK
#: Whether a text is cut between a byte of one kind (row) and a byte of another (column).
CUTS = np.zeros((7, 7), bool)
CUTS[:3, [SPACE, BREAK]] = True
CUTS[LETTER, [MARK, APOSTROPHE]] = True
CUTS[MARK, LETTER] = True

BLOCKS = "part int, block int, first_id long, n_ids long, bits int, doc_ids array<long>, lengths array<long>, ids binary"


def piece_starts(octets: np.ndarray) -> np.ndarray:
    """Marks bytes before which every byte-level tokenizer cuts: at white space after a word, and between words and marks."""
    kind, cut = KINDS[octets], np.zeros(len(octets), bool)
    cut[1:] = CUTS[kind[:-1], kind[1:]]
    blank = (kind == SPACE) | (kind == BREAK)
    cut[2:] |= blank[2:] & (kind[:-2] == WIDE_START)  # the second byte of such a character comes between
    # A single line break stands alone; in longer white space, what follows decides where it is cut.
    cut[1:] |= cut[:-1] & (kind[:-1] == BREAK) & ((kind[1:] <= APOSTROPHE) | (kind[1:] == WIDE_START))
    return cut


def bits_for(vocabulary: int) -> int:
    """The fewest bits that tell ``vocabulary`` ids apart."""
    return max(1, (vocabulary - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` (below 2**bits) as consecutive little-endian fields of ``bits`` bits."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"an id needs more than {bits} bits")
    octets = np.ascontiguousarray(ids, dtype="<u4").view(np.uint8).reshape(-1, 4)[:, : (bits + 7) // 8]
    return np.packbits(np.unpackbits(octets, axis=1, count=bits, bitorder="little"), bitorder="little").tobytes()


def unpack_ids(packed: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """The ids from ``start`` up to ``stop``, reading only the bytes that hold them."""
    first = start * bits
    octets = np.frombuffer(packed, np.uint8)[first // 8 : (stop * bits + 7) // 8]
    fields = np.unpackbits(octets, bitorder="little")[first % 8 : first % 8 + (stop - start) * bits].reshape(-1, bits)
    out = np.zeros((len(fields), 4), dtype=np.uint8)
    out[:, : (bits + 7) // 8] = np.packbits(fields, axis=1, bitorder="little")
    return out.view("<u4").ravel()


class TextEncoder:
    """Encodes whole texts with a tokenizer file, remembering the ids of pieces already seen.

    Byte-level tokenizers first cut a text into words, runs of marks and white space, and
    never join what they cut.  Such texts are cut at (some of) the same places, and each
    distinct piece is encoded once.  Other texts are encoded whole.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        split = self.tokenizer.pre_tokenizer
        self.by_piece = isinstance(split, ByteLevel) and split.use_regex and not split.add_prefix_space and self.tokenizer.normalizer is None
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cache = PieceCache(self._encode_pieces)
        # Byte-level tokens are written with one character for each byte they stand for.
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.token_bytes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def _encode_together(self, words: list[bytes]) -> list[bytes | None]:
        """The ids of words with a space before each, encoded as one text, which the tokenizer cuts at those spaces.

        The bytes that the tokens stand for tell where each word's ids end; if they don't, nothing is known.
        """
        ids = np.array(self.tokenizer.encode_batch_fast([b"".join(words).decode()], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = np.cumsum([len(w) for w in words])
        reached = np.cumsum(self.token_bytes[ids])
        stops = np.searchsorted(reached, ends) + 1
        if stops[-1] != len(ids) or (reached[stops - 1] != ends).any():
            return [None] * len(words)
        packed, stops = ids.tobytes(), (4 * stops).tolist()
        return [packed[a:b] for a, b in zip([0, *stops], stops, strict=False)]

    def _encode_pieces(self, pieces: list[bytes]) -> Iterator[bytes]:
        """The ids of each piece as little-endian unsigned 32-bit integers."""
        known: dict[bytes, bytes | None] = {}
        words = [p for p in pieces if self.by_piece and SPACED_WORD.fullmatch(p)]
        for at in range(0, len(words), 4_000):
            some = words[at : at + 4_000]
            known.update(zip(some, self._encode_together(some), strict=True))
        rest = [p for p in pieces if known.get(p) is None]
        for at in range(0, len(rest), 4_000):
            some = rest[at : at + 4_000]
            found = self.tokenizer.encode_batch_fast([p.decode() for p in some], add_special_tokens=False)
            known.update((p, np.array(f.ids, dtype="<u4").tobytes()) for p, f in zip(some, found, strict=True))
        return map(known.__getitem__, pieces)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        each = [t.encode() for t in texts]
        ends = np.cumsum([len(t) for t in each])
        octets = np.frombuffer(b"".join(each), np.uint8)
        cut = piece_starts(octets) if self.by_piece else np.zeros(len(octets), bool)
        for text, octets_of, end in zip(texts, each, ends.tolist(), strict=True):
            if self.by_piece and any(token in text for token in self.added):
                cut[end - len(octets_of) : end] = False
        begins = np.concatenate(([0], ends[:-1])) if each else ends
        cut[begins[begins < ends]] = True
        starts = np.flatnonzero(cut)
        ids, count = self.cache.ids(octets, starts)
        stops = np.concatenate(([0], np.cumsum(count)))[np.searchsorted(starts, ends)].tolist()
        packed = ids.tobytes()
        return [packed[4 * a : 4 * b] for a, b in zip([0, *stops], stops, strict=False)]


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder for all tasks of a Python worker."""
    return TextEncoder(tokenizer_file)


def write_token_file(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every text and write the ids, each document closed by ``end_id``, in ascending doc_id order.

    Null texts count as empty and null doc_ids come first; rows with the same doc_id
    follow each other ordered by a hash of their text.  Other columns are ignored.
    """
    schema = pa.schema([
        ("part", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()), ("bits", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("ids", pa.binary()),
    ])

    def blocks(batches):
        encoder, part, end = text_encoder(tokenizer_file), TaskContext.get().partitionId(), np.uint32(end_id).tobytes()
        bits = bits_for(max(encoder.tokenizer.get_vocab_size(with_added_tokens=True), end_id + 1))
        doc_ids, ids, held, first, block = [], [], 0, 0, 0

        def row():
            flat = np.frombuffer(b"".join(ids), "<u4")
            values = (part, block, first, len(flat), bits, doc_ids, [len(x) // 4 for x in ids], pack_ids(flat, bits))
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema, strict=True)], schema=schema)

        for some, texts in text_batches(batches):
            for doc_id, encoded in zip(some.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
                doc_ids.append(doc_id)
                ids.append(encoded + end)
                held += len(encoded) // 4 + 1
                if held >= BLOCK_IDS:
                    yield row()
                    doc_ids, ids, held, first, block = [], [], 0, first + held, block + 1
        if doc_ids:
            yield row()

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    )
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(path)


def _part_starts(table: DataFrame) -> DataFrame:
    """``part`` and ``base``: the number of ids in all parts before it."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return table.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))


def read_ids(spark: SparkSession, path: str, start: int, stop: int) -> np.ndarray:
    """The ids from place ``start`` up to ``stop`` of the whole file set, fewer where it ends before.

    Only the blocks that hold them are read, and of those only the bytes needed.
    """
    table = spark.read.schema(BLOCKS).parquet(path).select("part", "first_id", "n_ids", "bits", "ids")
    placed = table.join(F.broadcast(_part_starts(table)), "part").withColumn("at", F.col("base") + F.col("first_id"))

    def pieces(batches):
        for batch in batches:
            for b in batch.to_pylist():
                some = unpack_ids(b["ids"], b["bits"], max(start - b["at"], 0), min(stop - b["at"], b["n_ids"]))
                yield pa.RecordBatch.from_arrays([pa.array([b["at"]]), pa.array([some.tobytes()])], ["at", "ids"])

    held = placed.where((F.col("at") < stop) & (F.col("at") + F.col("n_ids") > start)).select("at", "n_ids", "bits", "ids")
    found = held.mapInArrow(pieces, "at long, ids binary").collect() if start < stop else []
    return np.frombuffer(b"".join(r["ids"] for r in sorted(found, key=lambda r: r["at"])), "<u4")


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit integers)."""
    schema = pa.schema([("part", pa.int32()), ("doc_id", pa.int64()), ("at", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def documents(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                b = batch.slice(i, 1).to_pylist()[0]
                lengths = np.array(b["lengths"], dtype=np.int64)
                ends = np.cumsum(lengths)
                flat = unpack_ids(b["ids"], b["bits"], 0, b["n_ids"]).tobytes()
                each = [flat[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(lengths), b["part"], np.int32)), pa.array(b["doc_ids"], pa.int64()),
                    pa.array(b["first_id"] + ends - lengths), pa.array(lengths), pa.array(each, pa.binary()),
                ], schema=schema)

    table = spark.read.schema(BLOCKS).parquet(path)
    found = table.mapInArrow(documents, "part int, doc_id long, at long, n_tokens long, ids binary")
    return found.join(F.broadcast(_part_starts(table)), "part").select("doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids")


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as a token file and read back each one's place, length and checksum."""
    path = fresh_dir(spark, "token_file")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_file(read_table(spark, folder, "documents"), path, tokenizer_file, end_id=2)
    return read_token_file(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
