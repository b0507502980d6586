"""The dataset manifest, token counts and tokenizer alignment against plain computations."""

import zlib
from collections import Counter
from functools import partial
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from vigilake.llm import alignment, merkle, queries, token_counts
from vigilake.llm.tables import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
# Made up for the test: scripts, white space, control characters and strings that look like special tokens.
TEXTS = [None, "", " ", "one\ntwo  three\n", "a ▁ b", "naïve café ", "<|endoftext|> and </s> <0x41>", "\x00\x1c end", "日本語 テスト 👩‍👩‍👧",
         "same text again", "same text again", "tabs\t\tand\r\n\r\nlines   ", "x" * 3000, "it's DON'T 1234567"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = (row.doc_id, row.source, row.lang, row.n_chars, text)
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def raised(nodes):
    return [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]


def plain_manifest(rows):
    """Every proof from whole levels in memory; a changed leaf is tried by building all again."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r.source is not None, (r.source or "").encode(), r.doc_id)):
        groups.setdefault(row.source, []).append(row)

    def climb(nodes, place):
        siblings = ""
        while len(nodes) > 1:
            run = place // 3 * 3
            siblings += "".join(n for i, n in enumerate(nodes[run:run + 3], run) if i != place)
            nodes, place = raised(nodes), place // 3
        return siblings, nodes[0]

    leaves = {g: [leaf(r, r.text) for r in members] for g, members in groups.items()}
    subroots = [climb(nodes, 0)[1] for nodes in leaves.values()]
    out = []
    for at, (group, members) in enumerate(groups.items()):
        for i, row in enumerate(members):
            inner, subroot = climb(leaves[group], i)
            outer, root = climb(subroots, at)
            folded = root
            if zlib.crc32(str(row.doc_id).encode()) % 2 == 0 and row.text:
                changed = leaves[group][:i] + [leaf(row, row.text.replace("\n", ""))] + leaves[group][i + 1:]
                folded = climb(subroots[:at] + [climb(changed, 0)[1]] + subroots[at + 1:], at)[1]
            out.append((row.doc_id, leaves[group][i], subroot, root, digest(inner, outer), folded, folded == root))
    return out


def written(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).withColumn("row", F.lit("an extra column")).write.parquet(f"{folder}/documents.parquet")
    return folder


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_whole_trees(spark, scratch, monkeypatch, levels):
    monkeypatch.setattr(queries.merkle, "manifest", partial(merkle.manifest, levels=levels))
    sources = ["hot"] * 30 + [None, "", "é", "z", "Z", None, "-"]
    rows = [(i * 7 % 101, TEXTS[i % len(TEXTS)], [None, "en"][i % 2], s, i) for i, s in enumerate(sources)]
    found = queries.dataset_manifest(spark, written(spark, scratch, rows))
    wanted = plain_manifest(spark.createDataFrame(rows, SCHEMA).collect())
    assert sorted(map(tuple, found.collect())) == sorted(wanted)
    assert {r.verified for r in found.collect()} == {True, False}


def test_manifest_of_one_and_of_no_document(spark, scratch):
    one = written(spark, f"{scratch}/one", [(5, "a", "en", "s", 1)])
    row = queries.dataset_manifest(spark, one).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == digest()
    assert queries.dataset_manifest(spark, written(spark, f"{scratch}/none", [])).collect() == []


def test_manifest_keeps_repeated_rows(spark, scratch):
    rows = [(1, "a", None, "s", 1)] * 5 + [(1, "b", None, "s", 1)]
    found = queries.dataset_manifest(spark, written(spark, scratch, rows)).collect()
    assert len(found) == 6 and len({r.root for r in found}) == 1


@pytest.mark.parametrize("most", [0, 10, 1 << 19])
def test_token_counts_equal_the_library(spark, scratch, monkeypatch, most):
    """With pre-tokens joined by shuffle, in both ways and by broadcast."""
    from tokenizers import Tokenizer
    monkeypatch.setattr(queries.token_counts, "count_tokens", partial(token_counts.count_tokens, most=most))
    tokenizer = Tokenizer.from_str(tokenizer_file(queries.BYTE_VOCABULARY).decode())
    texts = TEXTS + [" the end of the story"] * 20 + ["word " * 300]
    rows = [(i // 2, t, None, None, 0) for i, t in enumerate(texts)]
    found = queries.document_token_counts(spark, written(spark, scratch, rows)).collect()
    wanted = [(i // 2, len((t or "").encode()), n := len(tokenizer.encode(t or "", add_special_tokens=False)), n > 1024) for i, t in enumerate(texts)]
    assert Counter(map(tuple, found)) == Counter(wanted)


def test_long_texts_are_counted_and_aligned_in_parts(monkeypatch):
    text = "some words, one\n\nafter   another " * 50
    parts = list(token_counts.text_parts(text, token_counts.SEAM, 100))
    assert len(parts) > 5 and "".join(parts) == text
    whole = token_counts.pre_tokens(text, None)
    assert sum((token_counts.pre_tokens(p, None) for p in parts), Counter()) == whole
    runs = alignment.RUNS.findall(" " + text)
    assert [r for p in token_counts.text_parts(" " + text, alignment.SEAM, 100) for r in alignment.RUNS.findall(p)] == runs


def plain_alignment(texts):
    """Groups and links from the bytes of whole encodings."""
    a = alignment.ByteLevel(tokenizer_file(queries.BYTE_VOCABULARY))
    b = alignment.Pieces(tokenizer_file(queries.PIECE_MODEL))
    docs = []
    for text in texts:
        data = f" {text}".encode()
        ids = [a.tokenizer.encode(f" {text}", add_special_tokens=False).ids, b.model.encode(text or "")]
        tokens = [[v.tokens[i] for i in x] for v, x in zip((a, b), ids)]
        if not text or any(b"".join(t) != data for t in tokens):
            docs.append(([], [], [], []))
            continue
        ends = [[len(b"".join(t[:i + 1])) for i in range(len(t))] for t in tokens]
        links = [(x, y) for x, e, s in zip(ids[0], ends[0], [0, *ends[0]]) for y, f, r in zip(ids[1], ends[1], [0, *ends[1]]) if s < f and r < e]
        groups, cuts = [], [0, *sorted(set(ends[0]) & set(ends[1]))]
        for low, high in zip(cuts, cuts[1:]):
            groups.append("|".join(",".join(str(i) for i, e in zip(x, es) if low < e <= high) for x, es in zip(ids, ends)))
        docs.append((*ids, groups, links))
    count = Counter(link for d in docs for link in d[3])
    best = Counter()
    for (_, y), n in count.items():
        best[y] = max(best[y], n)
    return [(len(x), len(y), len(g), len(links), sum(count[k] == best[k[1]] for k in links), sum(count[k] for k in links),
             digest(";".join(g)) if g else "") for x, y, g, links in docs]


@pytest.mark.parametrize("frequent", [1, 40, 1 << 17])
def test_alignment_equals_whole_encodings(spark, scratch, monkeypatch, frequent):
    """With pairs joined by shuffle, in both ways and by broadcast."""
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    texts = [t[:200] if t else t for t in TEXTS] + ["the cat's hat", "The cat, the hat", "über die Straße"]
    rows = [(i, t, None, None, 0) for i, t in enumerate(texts)]
    found = queries.aligned_tokenizers(spark, written(spark, scratch, rows)).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == plain_alignment(texts)


def test_counts_and_alignment_of_an_empty_table(spark, scratch):
    folder = written(spark, scratch, [])
    assert queries.document_token_counts(spark, folder).collect() == []
    assert queries.aligned_tokenizers(spark, folder).collect() == []
