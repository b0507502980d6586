"""Token counts of whole texts without their ids.

Byte-level vocabularies encode each pre-token on its own, so a text's count is the sum over
its pre-tokens. Every different pre-token of the corpus goes through the library once; the
documents only keep how often they hold each.
"""

from __future__ import annotations

import json
import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilake.llm.tables import first_row_id, keep, slices, text_parts

#: Pre-tokens of byte-level vocabularies.
PRE_TOKENS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: No pre-token holds a white-space character after another one, so a long text may be cut there.
SEAM = regex.compile(r"(?<=\S)(?=\s)")
#: Most pre-tokens that are joined by broadcast: those that the most documents hold.
FREQUENT = 1 << 19


def special_tokens(tokenizer_json: bytes) -> list[str]:
    """Strings that the tokenizer takes out of a text before anything else, each as one token."""
    spec = json.loads(tokenizer_json)
    before = spec["pre_tokenizer"] or {}
    if spec["normalizer"] or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or not before.get("use_regex", True):
        raise ValueError("the vocabulary must be byte-level, without a normalizer or a prefix space")
    added = spec["added_tokens"]
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
        raise ValueError("special tokens that depend on the text around them are not supported")
    return sorted((t["content"] for t in added), key=len, reverse=True)


def pre_tokens(text: str, special: re.Pattern | None) -> Counter:
    """How often a text holds each pre-token and each special token."""
    found = Counter()
    for i, piece in enumerate(special.split(text) if special else [text]):
        if i % 2:
            found[piece] += 1
        else:
            for part in text_parts(piece, SEAM):
                found.update(PRE_TOKENS.findall(part))
    return found


@cache
def _tokenizer(tokenizer_json: bytes):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_json.decode())


@cache
def _own_tokens(tokenizer_json: bytes) -> frozenset[str]:
    """Texts of the vocabulary that encode to a single token; no more than the vocabulary holds."""
    tokenizer = _tokenizer(tokenizer_json)
    texts = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    return frozenset(t for t, e in zip(texts, tokenizer.encode_batch_fast(texts, add_special_tokens=False)) if len(e) == 1)


def _map(found: list[dict[str, int]]) -> pa.MapArray:
    ends = np.cumsum([0, *map(len, found)], dtype="i4")
    return pa.MapArray.from_arrays(ends, pa.array(chain.from_iterable(found), pa.string()),
                                   pa.array(chain.from_iterable(f.values() for f in found), pa.int64()))


def _threshold(different: DataFrame, most: int) -> float:
    """A number of documents that at most ``most`` pre-tokens reach. They are counted in steps of
    an eighth of a doubling, so there are only some hundred sizes at any scale."""
    step = F.floor(F.log2("documents") * 8)
    for size, number in different.groupBy(step).count().orderBy(step.desc()).collect():
        most -= number
        if most < 0:
            return 2 ** ((size + 1) / 8)
    return 0


def count_tokens(docs: DataFrame, tokenizer_json: bytes, key: str = "doc_id", text: str = "text", most: int = FREQUENT) -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``docs``.

    Counts are those of the library without begin or end tokens; special tokens inside texts
    count as one each. Null and empty texts have none. Rows are counted one by one, also if
    they share a key or have none; other columns are ignored. Pre-tokens that are tokens
    themselves are counted where they stand. Of the others, those that very many documents hold
    (``most`` at most) are joined by broadcast, the rest by a shuffle, so no task gets a hot one.
    """
    special = special_tokens(tokenizer_json)
    pattern = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, own = first_row_id(), _own_tokens(shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, row = pa.array(range(row, row + part.num_rows), pa.int64()), row + part.num_rows
                size = pc.fill_null(pc.binary_length(part["text"]), 0).cast(pa.int64())
                found = [pre_tokens(t, pattern) if t else Counter() for t in part["text"].to_pylist()]
                longer = [{p: n for p, n in f.items() if p not in own} for f in found]
                single = pa.array((f.total() - sum(more.values()) for f, more in zip(found, longer)), pa.int64())
                yield pa.RecordBatch.from_arrays([part["key"], ids, size, single, _map(longer)], schema.names)

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        for batch in batches:
            for part in slices(batch, "piece"):
                encoded = tokenizer.encode_batch_fast(part["piece"].to_pylist(), add_special_tokens=False)
                yield pa.RecordBatch.from_arrays([part["piece"], part["documents"], pa.array(map(len, encoded), pa.int64())],
                                                 ["piece", "documents", "tokens"])

    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = T.StructType([source.schema["key"]]).add("row", "long").add("n_bytes", "long").add("single", "long").add("pieces", T.MapType(T.StringType(), T.LongType()))
    texts = keep(source.mapInArrow(frequencies, schema), "pre-tokens", "zstd")
    held = texts.select("row", F.explode("pieces").alias("piece", "times"))
    different = held.groupBy("piece").agg(F.count("*").alias("documents"))
    different = keep(different.mapInArrow(lengths, "piece string, documents long, tokens long"), "pre-token-counts")
    often = F.col("documents") >= _threshold(different, most)
    frequent = F.broadcast(different.where(often).select("piece", "tokens"))
    others = held.join(frequent, "piece", "left_anti").join(different.where(~often).select("piece", "tokens"), "piece")
    counts = (held.join(frequent, "piece").unionByName(others)
              .groupBy("row").agg(F.sum(F.col("times") * F.col("tokens")).alias("n_tokens")))
    return texts.join(counts, "row", "left").select(F.col("key").alias(key), "n_bytes", (F.col("single") + F.coalesce("n_tokens", F.lit(0))).alias("n_tokens"))
