"""Byte-level BPE encoding and decoding as a tree reduction.

A text is halved until the parts are vocabulary tokens; the encodings of neighbouring halves
are then joined. A token sequence is the encoding of its bytes exactly when every two
adjacent tokens are the encoding of their own bytes. So a join only has to encode a window
around the seam again, and may stop growing it as soon as the window's outermost tokens come
out unchanged: every pair outside it was valid before and still is.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from vigilake.llm.tables import slices, tokenizer_file

#: Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: No piece holds a white-space character after another one, so a text may be halved there.
_SEAM = regex.compile(r"(?<=\S)(?=\s)")
#: Longer texts are halved at a seam, and longer id lists in the middle.
LEAF_CHARS, LEAF_IDS = 1 << 20, 1 << 16
_BYTES = [bytes([c]) for c in range(256)]


class BytePairs:
    """Encoder and decoder for a rank file (lines of base64 token and rank)."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN, most_pieces: int = 1 << 18):
        """``most_pieces`` bounds the encodings kept for pieces that come again."""
        self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.ids = {token: rank.to_bytes(4, "little") for token, rank in self.ranks.items()}
        self._split = regex.compile(pattern).findall
        self._pieces = _Pieces(self, most_pieces)
        self._windows: dict[bytes, list[bytes]] = {}
        self._most_windows = most_pieces // 2

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if len(text) > LEAF_CHARS and (seam := _SEAM.search(text, len(text) // 2)):
            return self.encode(text[:seam.start()]) + self.encode(text[seam.start():])
        return b"".join(map(self._pieces.__getitem__, self._split(text)))

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of a sequence of ids."""
        if len(ids) > LEAF_IDS:
            half = len(ids) // 2
            return self.decode(ids[:half]) + self.decode(ids[half:])
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def tree(self, piece: bytes) -> list[bytes]:
        """Tokens of one piece."""
        if piece in self.ranks or len(piece) < 2:
            return [piece]
        if (known := self._windows.get(piece)) is not None:
            return known
        half = len(piece) // 2
        tokens = self.join(self.tree(piece[:half]), self.tree(piece[half:]))
        if len(piece) <= 8:  # parts of words come again in other words
            self._windows[piece] = tokens
        return tokens

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """Encoding of the bytes of two neighbouring encodings."""
        n = 1
        while True:
            a, b = left[-n:], right[:n]
            window = self.merge(b"".join(a + b))
            if (len(a) == len(left) or window[0] == a[0]) and (len(b) == len(right) or window[-1] == b[-1]):
                return left[:-n] + window + right[n:]
            n *= 2

    def merge(self, data: bytes) -> list[bytes]:
        """Encode a short window from scratch: best-ranked pair first, leftmost of equals."""
        if data in self.ranks:
            return [data]
        if (known := self._windows.get(data)) is not None:  # most seams come again in other words
            return known
        if len(self._windows) >= self._most_windows:
            self._windows.clear()
        rank, none = self.ranks.get, len(self.tokens)
        parts = [_BYTES[c] for c in data]
        pairs = [rank(data[i:i + 2], none) for i in range(len(data) - 1)]
        while pairs and (best := min(pairs)) < none:
            i = pairs.index(best)
            parts[i] = joined = self.tokens[best]
            del parts[i + 1], pairs[i]
            if i < len(pairs):
                pairs[i] = rank(joined + parts[i + 1], none)
            if i:
                pairs[i - 1] = rank(parts[i - 1] + joined, none)
        if len(data) <= 32:
            self._windows[data] = parts
        return parts


class _Pieces(dict):
    """Ids of pieces met so far; it starts anew when full."""

    def __init__(self, codec: BytePairs, most: int):
        super().__init__()
        self.codec, self.most = codec, most

    def __missing__(self, piece: str) -> bytes:
        ids = b"".join([self.codec.ids[t] for t in self.codec.tree(piece.encode())])
        if len(piece) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[piece] = ids
        return ids


@cache
def _codec(ranks: bytes, pattern: str) -> BytePairs:
    return BytePairs(ranks, pattern)


class ByteBpe:
    """Column functions that encode texts and decode ids with one vocabulary.

    A null text encodes like an empty one, to no ids; null ids decode to no bytes. Texts are
    whole, whatever their length, and rows are independent, so nothing is shuffled.
    """

    def __init__(self, spark: SparkSession, file: str = "byte_bpe_50k.tiktoken", folder: str | None = None,
                 pattern: str = SPLIT_PATTERN):
        shared = spark.sparkContext.broadcast(tokenizer_file(file, folder))

        @F.arrow_udf("binary")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _codec(shared.value, pattern)
            for texts in batches:
                yield pa.array((codec.encode(t.as_py() or "") for t in texts), pa.binary())

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _codec(shared.value, pattern)
            for ids in batches:
                yield pa.array((codec.decode(np.frombuffer(i.as_py() or b"", "<u4")) for i in ids), pa.binary())

        @F.arrow_udf("struct<ids:binary,decoded:binary>")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _codec(shared.value, pattern)
            for batch in batches:
                for part in slices(pa.RecordBatch.from_arrays([batch], ["text"]), "text"):
                    ids = [codec.encode(t or "") for t in part["text"].to_pylist()]
                    decoded = pa.array((codec.decode(np.frombuffer(i, "<u4")) for i in ids), pa.binary())
                    yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), decoded], ["ids", "decoded"])

        self._encode, self._decode, self._round_trip = encode, decode, round_trip

    def encode(self, text: Column | str) -> Column:
        """Ids of each text, as little-endian unsigned 32-bit integers in one binary value."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Bytes of each id sequence."""
        return self._decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Ids of each text and the bytes they decode to, as a struct ``ids``, ``decoded``; one
        vocabulary table in each process serves both ways."""
        return self._round_trip(text)
