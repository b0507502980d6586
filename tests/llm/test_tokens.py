"""Token operators against the public tokenizer libraries and exact round trips."""

import base64
import random
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from vigilake.llm import packing, token_files
from vigilake.llm.byte_bpe import SPLIT_PATTERN, BytePairs, ByteBpe
from vigilake.llm.tables import tokenizer_file

WORDS = tokenizer_file("word_bpe_49k.json")
SCHEMA = "doc_id long, text string, ids int"  # a column named like one that the operators make
PARTS = ["the", "The", "É", "ß.", "don't", "'LL", "42", "½", "İ.", "é", "!!,", " ", "  ", "\n", "\t", " ", "一", "😀", "<|endoftext|>", "aaaaaaa", " \u09b9\u09df. "]


@pytest.fixture(scope="module")
def texts():
    r = random.Random(7)
    made = ["".join(r.choice(PARTS) for _ in range(r.randint(1, 40))) for _ in range(300)]
    return [None, "", " ", "a" * 5000, "word " * 9000, "same", "same", *made]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], SCHEMA).repartition(5)


def library_ids(text, end):
    tokenizer = Tokenizer.from_str(WORDS.decode())
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def test_byte_bpe_equals_the_library_and_decodes_exactly(spark, docs, texts):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, tokenizer_file("byte_bpe_50k.tiktoken").splitlines())}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    bpe = ByteBpe(spark)
    rows = docs.select("doc_id", bpe.encode("text").alias("ids")).withColumn("back", bpe.decode("ids")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(texts[r.doc_id] or "")
        assert r.back.decode() == (texts[r.doc_id] or "")


def test_halved_texts_encode_like_whole_ones(monkeypatch):
    codec = BytePairs(tokenizer_file("byte_bpe_50k.tiktoken"))
    text = "Some words,  more words\n\n and 123 numbers " * 50
    whole = codec.encode(text)
    monkeypatch.setattr("vigilake.llm.byte_bpe.LEAF_CHARS", 40)
    monkeypatch.setattr("vigilake.llm.byte_bpe.LEAF_IDS", 16)
    assert codec.encode(text) == whole
    assert codec.decode(np.frombuffer(whole, "<u4")).decode() == text


@pytest.mark.parametrize("bits", [1, 5, 8, 13, 16, 17, 32])
def test_packed_ids_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype("<u4")
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert (token_files.unpack(packed, bits, 1001) == ids).all()
    if bits < 32:
        with pytest.raises(ValueError):
            token_files.pack(np.array([1 << bits], "<u4"), bits)


def test_token_files_hold_all_documents_in_order(docs, texts):
    files = token_files.write_token_files(docs, WORDS, end_id=2)
    place = 0
    for r in sorted(token_files.read_token_files(files).collect()):
        ids = library_ids(texts[r.doc_id], 2)
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (place, len(ids), ids)
        place += len(ids)
    assert place == sum(r.tokens for r in files.collect())


def test_token_files_of_no_and_of_unnamed_documents(spark):
    empty = token_files.read_token_files(token_files.write_token_files(spark.createDataFrame([], SCHEMA), WORDS, end_id=2))
    assert empty.count() == 0
    odd = spark.createDataFrame([(None, "a", 0), (3, "b", 0), (3, None, 0)], SCHEMA)
    assert [r.doc_id for r in sorted(token_files.read_token_files(token_files.write_token_files(odd, WORDS, end_id=2)).collect(), key=lambda r: r.start)] == [None, 3, 3]


def test_packed_sequences_hold_every_token_once_without_gaps(docs, texts):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, WORDS, end_id=1, capacity=64).collect():
        pieces[r.doc_id].append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = library_ids(text, 1)
        assert sorted(pieces[i]) == [(n, at, ids[at:at + 64]) for n, at in enumerate(range(0, len(ids), 64))]
    for own in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(own)])
        assert [at for at, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= 64


def best_fit(lengths, capacity):
    """Sequences that placing one piece after another needs."""
    rooms = []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= n]
        if fits:
            rooms.remove(min(fits))
        rooms.append((min(fits) if fits else capacity) - n)
    return len(rooms)


@pytest.mark.parametrize("seed", range(20))
def test_plan_needs_about_as_few_sequences_as_single_placement(seed):
    r = random.Random(seed)
    lengths = [r.randint(1, r.choice([10, 40, 100])) for _ in range(400)]
    counts = {n: lengths.count(n) for n in set(lengths)}
    last = max((row[2] + (following - row[1] - 1) // row[3] for row, following in ends(packing.plan(counts, 100), counts)), default=-1)
    assert last + 1 <= best_fit(lengths, 100) + 2


def ends(plan, counts):
    for i, row in enumerate(plan.tolist()):
        same = i + 1 < len(plan) and plan[i + 1][0] == row[0]
        yield row, plan[i + 1][1] if same else counts[row[0]]


def test_round_trip_equals_encoding_and_decoding(spark, docs):
    bpe = ByteBpe(spark)
    for r in docs.select("text", bpe.encode("text").alias("ids"), bpe.round_trip("text").alias("both")).collect():
        assert r.both.ids == r.ids and r.both.decoded.decode() == (r.text or "")
