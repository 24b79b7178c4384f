"""SentencePiece encoding and decoding with a suffix array.

The distinct words of a batch of texts are joined into one string, whose suffixes are
sorted.  Binary search finds every vocabulary piece in it as a range of suffixes, and
each hit is an edge from the piece's start to its end.  Models made by byte-pair
merging need the edges in order of the pieces' scores: an edge is taken when exactly
two tokens lie between its ends.  That gives the same tokens as merging the
best-scored neighbours again and again, where a shortest path would not.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from plateboard.llm.common import PieceCache, read_table, schema_with, text_batches

SPACE = "▁"
#: Suffixes are sorted for at most about this many bytes of distinct words at a time.
INDEX_BYTES = 200_000


class PieceCodec:
    """Encodes and decodes texts with the pieces of a SentencePiece model file made by byte-pair merging."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.bytes = {i: bytes([b]) for b, i in self.byte_ids.items()}
        self.unknown = model.unk_id()
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.pieces = {i: model.id_to_piece(i).encode() for i in plain}
        if any(SPACE in p.decode().lstrip(SPACE) for p in self.pieces.values()):
            raise ValueError("pieces that go on after a word's end are not supported")
        self.ids = {p: i for i, p in self.pieces.items()}
        # Pieces of several characters, best score first; single characters are there from the start.
        merged = sorted((i for i in plain if len(self.pieces[i].decode()) > 1), key=lambda i: -model.get_score(i))
        self.merged = np.array([self.pieces[i] for i in merged])
        self.lengths = np.array([len(self.pieces[i]) for i in merged])
        self.width = int(self.lengths.max(initial=1))
        self.table = {i: self.pieces.get(i) or self.bytes.get(i, b"") for i in ids}
        self.cache = PieceCache(self._encode_words)

    def edges(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every hit of a merged piece in ``text``, best-scored pieces first, then from the left."""
        padded = np.frombuffer(text + b"\0" * self.width, np.uint8)
        suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, self.width)[: len(text)]).view(f"S{self.width}").ravel()
        order = np.argsort(suffixes, kind="stable")
        ordered = suffixes[order]
        low = np.searchsorted(ordered, self.merged, "left")
        beyond = np.array([p + b"\xff" * (self.width - len(p)) for p in self.merged.tolist()])
        hits = np.searchsorted(ordered, beyond, "right") - low
        piece = np.repeat(np.arange(len(hits)), hits)
        start = order[np.arange(len(piece)) - np.repeat(np.cumsum(hits) - hits, hits) + low[piece]]
        by_score = np.lexsort((start, piece))
        return start[by_score], start[by_score] + self.lengths[piece[by_score]]

    def tokens(self, words: list[str]) -> list[bytes]:
        """The ids of each word as 32-bit integers; a word holds SPACE at its start only."""
        text = "\n".join(words).encode()  # no piece spans two words: the model splits at SPACE and has no line break
        octets = np.frombuffer(text, np.uint8)
        begins = np.append(np.flatnonzero((octets & 0xC0) != 0x80), len(text))
        after = np.full(len(text) + 1, -1)
        after[begins[:-1]] = begins[1:]
        after = after.tolist()  # where the token that starts here ends; -1 within tokens
        start, end = self.edges(text)
        for a, b in zip(start.tolist(), end.tolist(), strict=True):
            middle = after[a]
            if middle > 0 and after[middle] == b:
                after[a], after[middle] = b, -1
        out, at = [], 0
        for word in words:
            found, stop = [], at + len(word.encode())
            while at < stop:
                token = text[at : after[at]]
                piece = self.ids.get(token)
                if piece is not None:
                    found.append(piece)
                elif self.byte_ids:
                    found += [self.byte_ids[b] for b in token]
                else:
                    found.append(self.unknown)
                at = after[at]
            out.append(np.array(found, np.int32).tobytes())
            at = stop + 1
        return out

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        """The ids of each word, indexing about INDEX_BYTES of them at a time."""
        ends = np.cumsum([len(w) + 1 for w in words])
        at = 0
        while at < len(words):
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + INDEX_BYTES, "right")))
            yield from self.tokens([w.decode().replace(" ", SPACE) for w in words[at:stop]])
            at = stop

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Ids of each text, as the SentencePiece library gives them for a model without text normalisation."""
        each = [(" " + t.replace(SPACE, " ")).encode() if t else b"" for t in texts]
        ends = np.cumsum([len(t) for t in each])
        octets = np.frombuffer(b"".join(each), np.uint8)
        space = octets == 0x20
        cut = space.copy()
        cut[1:] &= ~space[:-1]  # a word has the spaces before it: no piece goes beyond
        cut[[e - len(t) for e, t in zip(ends.tolist(), each, strict=True) if t]] = True
        starts = np.flatnonzero(cut)
        ids, count = self.cache.ids(octets, starts)
        stops = np.cumsum(count)[np.searchsorted(starts, ends) - 1] if len(starts) else ends
        stops = np.where(ends > 0, stops, 0).tolist()
        return [ids[a:b].astype(np.int32) for a, b in zip([0, *stops], stops, strict=False)]

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` stand for; ids of control pieces give nothing, broken bytes give U+FFFD."""
        joined = b"".join(map(self.table.__getitem__, ids.tolist())).decode(errors="replace")
        return joined.replace(SPACE, " ").removeprefix(" ")


@lru_cache(maxsize=1)
def piece_codec(model_file: str) -> PieceCodec:
    """One codec for all tasks of a Python worker."""
    return PieceCodec(model_file)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` without ``text``, with ``ids`` (its pieces), ``n_ids`` and ``round_trip``: whether they decode to the text again.

    Null and empty texts have no ids; null counts as empty.  Existing columns with the new names are replaced.
    """
    rest = [c for c in docs.columns if c not in ("text", "ids", "n_ids", "round_trip")]

    def rows(batches):
        codec = piece_codec(model_file)
        for some, texts in text_batches(batches):
            ids = codec.encode(texts)
            same = [codec.decode(i) == t for i, t in zip(ids, texts, strict=True)]
            n_ids = np.array([len(i) for i in ids], np.int32)
            lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(n_ids)).astype(np.int32), np.concatenate(ids))
            new = [lists, pa.array(n_ids), pa.array(same, pa.bool_())]
            yield pa.RecordBatch.from_arrays([*(some.column(c) for c in rest), *new], [*rest, "ids", "n_ids", "round_trip"])

    schema = schema_with(docs.select(rest), "ids array<int>, n_ids int, round_trip boolean")
    return docs.select(*rest, "text").mapInArrow(rows, schema)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to its text again."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
