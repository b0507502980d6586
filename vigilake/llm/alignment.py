"""Alignment of two tokenizers' tokens over the same texts.

Both encodings are laid over the bytes of a text. Where tokens of both end, the text is cut
into groups; tokens that share bytes are linked. The spans that the libraries report give the
ends of most tokens; a token that holds only part of a character has no span of its own and is
placed by its decoded bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilake.llm.tables import first_row_id, keep, slices, text_parts

#: Neither vocabulary has a token that reaches over a space after another character, so the runs
#: between such places are encoded on their own, and each different run only once for many texts.
#: A single space at the very end stays with the run before it, as no encoding starts from nothing.
SEAM = regex.compile(r"(?<=\S)(?= [\s\S])")
RUNS = regex.compile(r"\s*\S+(?:[^\S ]\s*\S+)*(?:[^\S ]\s*\Z| \Z)?|\s+")
#: Different runs that a task keeps; it starts anew when there are more.
MOST_RUNS = 1 << 18
#: Pairs that hold more than one in this many links are sent to every task: there are fewer of them.
FREQUENT = 1 << 17


def _byte_letters() -> dict[str, int]:
    """Byte of each letter that byte-level vocabularies write bytes with: printable ones stand for
    themselves, the others for the code points from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {**{chr(b): b for b in printable}, **{chr(256 + i): b for i, b in enumerate(others)}}


class Vocabulary:
    """Ids of a text with the places where their tokens end."""

    tokens: list[bytes]

    def __init__(self):
        self.sizes = np.array(list(map(len, self.tokens)))

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and starts and ends of their spans in bytes."""
        raise NotImplementedError

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids and ends in bytes; None if the tokens do not give the text back.

        Spans tell where tokens end, except inside a character: there, spans of neighbours
        overlap or are empty, and the decoded bytes decide.
        """
        ids, starts, ends = self.spans(text)
        if b"".join(map(self.tokens.__getitem__, ids.tolist())) != text.encode():
            return None
        whole = ends > starts
        whole[:-1] &= ends[:-1] == starts[1:]
        return ids, ends if whole.all() else np.where(whole, ends, np.cumsum(self.sizes[ids]))


class ByteLevel(Vocabulary):
    """A byte-level ``tokenizers`` vocabulary. Special tokens in a text are plain text."""

    def __init__(self, tokenizer_json: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, letters = Tokenizer.from_str(tokenizer_json.decode()), _byte_letters()
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        self.tokens = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.tokens[i] = bytes(letters[c] for c in token)
        super().__init__()

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = self.tokenizer.encode(text, add_special_tokens=False)
        starts, ends = np.fromiter(chain.from_iterable(found.offsets), "i8", 2 * len(found.ids)).reshape(-1, 2).T
        if not text.isascii():
            points = np.frombuffer(text.encode("utf-32-le"), "<u4")
            width = np.concatenate([[0], np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF))])
            starts, ends = width[starts], width[ends]
        return np.array(found.ids), starts, ends


class Pieces(Vocabulary):
    """A ``sentencepiece`` vocabulary that puts a space before every text."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.tokens = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(pieces)]
        super().__init__()

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``text`` starts with the space that the library adds."""
        found = self.model.encode(text[1:], return_type="proto", num_threads=1).pieces
        ends = np.fromiter((p.end + 1 for p in found), "i8", len(found))
        return np.fromiter((p.id for p in found), "i8", len(found)), np.concatenate([[0], ends[:-1]]), ends


class Runs(dict):
    """The different runs met so far, by their place in tables of numbers, groups and links; -1 for
    a run that one of the vocabularies does not give back."""

    FIELDS = ("n_a", "n_b", "n_groups", "n_links")

    def __init__(self, a: Vocabulary, b: Vocabulary):
        super().__init__()
        self.a, self.b = a, b
        # Each id as text, followed by what separates it from the next one inside and at the end of a group.
        self.names = [f"{i}{mark}" for v, end in ((a, "|"), (b, ";")) for i in range(len(v.tokens)) for mark in (",", end)]
        self.name_sizes = np.array(list(map(len, self.names)))
        self.restart()

    def restart(self) -> None:
        self.clear()
        self.groups: list[str] = []
        self.numbers = np.zeros((0, len(self.FIELDS)), "i8")
        self.links = np.zeros(0, pair_type(self.a, self.b))
        self.link_ends = np.zeros(0, "i8")

    def align(self, text: str | None, runs: list[str]) -> tuple[np.ndarray, str, bytes]:
        """Numbers, digest of the groups, and links of a text whose runs are all known."""
        places = np.fromiter(map(self.__getitem__, runs), "i8", len(runs))
        if not text or places.min() < 0:
            return np.zeros(len(self.FIELDS), "i8"), "", b""
        state, groups = sha256(), self.groups
        for i in range(0, len(places), 1 << 16):
            state.update(((";" if i else "") + ";".join([groups[p] for p in places[i:i + (1 << 16)].tolist()])).encode())
        numbers = self.numbers[places]
        sizes = numbers[:, 3]
        before = self.link_ends[places] - np.cumsum(sizes)  # from a link's place in the text to that in the table
        return numbers.sum(0), state.hexdigest(), self.links[np.repeat(before, sizes) + np.arange(sizes.sum())].tobytes()

    def learn(self, runs: list[str]) -> None:
        """Align new runs. Those that end in white space would run into the next one, so they go alone."""
        alone = [r for r in runs if r[-1].isspace()]
        for some in ([r for r in runs if not r[-1].isspace()], *([r] for r in alone)):
            self._learn(some)

    def _learn(self, runs: list[str]) -> None:
        if not runs:
            return
        text = "".join(runs)
        a, b = self.a.encode(text), self.b.encode(text)
        if a is None or b is None:
            if len(runs) == 1:
                self[runs[0]] = -1
            else:
                self._learn(runs[:len(runs) // 2])
                self._learn(runs[len(runs) // 2:])
            return
        (a, a_ends), (b, b_ends) = a, b
        # Between neighbouring ends lies one token of each side: every such stretch is a link.
        ends = np.union1d(a_ends, b_ends)
        starts = np.concatenate([[0], ends[:-1]])
        a_at, b_at = np.searchsorted(a_ends, starts, "right"), np.searchsorted(b_ends, starts, "right")
        cuts = ends[(a_ends[a_at] == ends) & (b_ends[b_at] == ends)]
        run_ends = np.cumsum(np.fromiter((len(r.encode()) for r in runs), "i8", len(runs)))
        numbers = [np.diff(np.searchsorted(places, run_ends, "right"), prepend=0) for places in (a_ends, b_ends, cuts, ends)]
        self.update(zip(runs, range(len(self.groups), len(self.groups) + len(runs))))
        self.groups += self._written(a, a_ends, b, b_ends, cuts, run_ends)
        self.numbers = np.concatenate([self.numbers, np.stack(numbers, 1)])
        self.link_ends = np.concatenate([self.link_ends, len(self.links) + np.cumsum(numbers[3])])
        self.links = np.concatenate([self.links, (a[a_at] * len(self.b.tokens) + b[b_at]).astype(self.links.dtype)])

    def _written(self, a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray, cuts: np.ndarray, run_ends: np.ndarray) -> list[str]:
        """Groups of each run as text."""
        group = [np.searchsorted(cuts, e) for e in (a_ends, b_ends)]
        names = np.concatenate([a * 2 + (cuts[group[0]] == a_ends), (b + len(self.a.tokens)) * 2 + (cuts[group[1]] == b_ends)])
        names = names[np.argsort(np.concatenate([group[0] * 2, group[1] * 2 + 1]), kind="stable")]
        text = "".join(map(self.names.__getitem__, names.tolist()))
        tokens = np.searchsorted(a_ends, run_ends, "right") + np.searchsorted(b_ends, run_ends, "right")
        last = np.cumsum(self.name_sizes[names])[tokens - 1].tolist()
        return [text[start:end - 1] for start, end in zip([0, *last], last)]


def pair_type(a: Vocabulary, b: Vocabulary) -> np.dtype:
    """The smallest type for pairs, numbered as a id * size of b + b id."""
    return np.dtype("<u4" if len(a.tokens) * len(b.tokens) <= 1 << 32 else "<i8")


@cache
def _vocabularies(tokenizer_json: bytes, model: bytes) -> tuple[ByteLevel, Pieces]:
    return ByteLevel(tokenizer_json), Pieces(model)


def align_tokens(docs: DataFrame, tokenizer_json: bytes, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Align a byte-level ``tokenizers`` vocabulary (a) with a ``sentencepiece`` one (b).

    Returns for every row of ``docs``: ``key``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``;
    ``n_best``, the links whose pair of ids is the most frequent one of its b id in all
    documents, ties included; ``count_sum``, how many links in all documents hold the pairs of
    its links, added up; and ``groups_sha256``, a digest of the groups. Texts that are null,
    empty or not given back whole by one of the vocabularies have no tokens: zeros and an empty
    digest. Rows count one by one, also if they share a key; other columns are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((tokenizer_json, model))
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    counted = T.StructType([source.schema["key"]]).add("row", "long")
    for name in Runs.FIELDS:
        counted = counted.add(name, "long")
    counted = counted.add("groups_sha256", "string")
    kind, second = pair_type(*_vocabularies(tokenizer_json, model)), len(_vocabularies(tokenizer_json, model)[1].tokens)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, row = Runs(*_vocabularies(*shared.value)), first_row_id()
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part["text"].to_pylist()
                found = [[r for p in text_parts(" " + t, SEAM) for r in RUNS.findall(p)] if t else [] for t in texts]
                if len(runs) > MOST_RUNS:
                    runs.restart()
                runs.learn(list({r for f in found for r in f} - runs.keys()))
                numbers, digests, links = zip(*map(runs.align, texts, found))
                rows, row = pa.array(range(row, row + part.num_rows), pa.int64()), row + part.num_rows
                columns = [part["key"], rows, *map(pa.array, np.array(numbers).T), pa.array(digests), pa.array(links)]
                yield pa.RecordBatch.from_arrays(columns, [*counted.names, "links"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "links", 16 << 20):
                pairs, times = np.unique(np.frombuffer(b"".join(part["links"].to_pylist()), kind), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs.astype("i8")), pa.array(times)], ["pair", "times"])

    found = keep(source.mapInArrow(align, T.StructType([*counted]).add("links", "binary")), "aligned")
    pairs = keep(found.select("links").mapInArrow(count, "pair long, times long").groupBy("pair").agg(F.sum("times").alias("times")), "pairs")
    pairs = pairs.withColumn("second", F.col("pair") % second)
    most = pairs.groupBy("second").agg(F.max("times").alias("most"))
    pairs = keep(pairs.join(most, "second").select("pair", "times", (F.col("times") == F.col("most")).alias("best")), "pair-counts")
    often = F.col("times") * FREQUENT > (pairs.agg(F.sum("times")).first()[0] or 0)
    table = pairs.where(often).orderBy("pair").toArrow()
    frequent = spark.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "times", "best")])
    sums = T.StructType([*counted]).add("n_best", "long").add("count_sum", "long").add("rare", T.ArrayType(T.LongType()))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, times, best = frequent.value
        table = np.append(table, -1)
        for batch in batches:
            for part in slices(batch, "links", 4 << 20):
                links = [np.frombuffer(x, kind) for x in part["links"].to_pylist()]
                pairs, ends = np.concatenate(links), np.cumsum([0, *map(len, links)])
                at = np.searchsorted(table[:-1], pairs)
                known = table[at] == pairs
                totals = [np.concatenate([[0], np.cumsum(np.where(known, np.append(v, 0)[at], 0))]) for v in (best, times)]
                rare = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(~known)])[ends].astype("i4"), pa.array(pairs[~known].astype("i8")))
                yield pa.RecordBatch.from_arrays([*(part[c] for c in counted.names), *(pa.array(np.diff(t[ends])) for t in totals), rare], sums.names)

    found = keep(found.mapInArrow(weigh, sums), "weighed")
    more = found.select("row", F.explode("rare").alias("pair")).join(pairs.where(~often), "pair")
    more = more.groupBy("row").agg(F.count_if("best").alias("more_best"), F.sum("times").alias("more_times"))
    best, times = (F.col(c) + F.coalesce(m, F.lit(0)) for c, m in (("n_best", "more_best"), ("count_sum", "more_times")))
    return found.join(more, "row", "left").select(F.col("key").alias(key), *Runs.FIELDS, best.alias("n_best"), times.alias("count_sum"), "groups_sha256")
