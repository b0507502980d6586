"""Similar documents, languages, personal data and chat examples on small made-up rows."""

import os
import random
import re
import time
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from vigilake.llm import chat, languages, ngram_join, personal_data, tables


def shingles(text):
    words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words)} if 0 < len(words) < 5 else {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_similar_documents_equal_a_comparison_of_all_pairs(spark):
    r = random.Random(3)
    common = " ".join(f"licence{i}" for i in range(30))
    texts = [None, "", "  ", "two words", "TWO  words", "Éa b c d e", "éa b c d e"]
    for group in range(12):  # copies with a few words changed, some with a passage that many share
        base = [f"g{group}w{r.randint(0, 400)}" for _ in range(r.randint(6, 150))]
        for _ in range(r.randint(1, 14)):
            words = list(base)
            for _ in range(r.randint(0, 3)):
                words[r.randrange(len(words))] = f"x{r.randint(0, 9)}"
            texts.append(" ".join(words) + (" " + common if r.random() < 0.3 else ""))
    rows = list(enumerate(texts))
    r.shuffle(rows)
    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                a, b = sorted((top(i), top(j)))
                parent[b] = a
    docs = spark.createDataFrame([(k, t, "z") for k, t in rows], "doc_id long, text string, component string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs).collect()}
    assert found == {i: (len(sets[i]), top(i)) for i in range(len(texts))}


def test_similar_documents_of_odd_tables(spark):
    schema = "doc_id long, text string"
    assert ngram_join.similar_documents(spark.createDataFrame([], schema)).count() == 0
    odd = spark.createDataFrame([(None, "a b"), (5, "a b"), (5, "a b"), (4, "c")], schema)
    assert sorted((r.doc_id or 0, r.component_id) for r in ngram_join.similar_documents(odd).collect()) == [(0, 5), (4, 4), (5, 5), (5, 5)]


def test_copies_of_one_text_are_not_compared_in_pairs(spark, monkeypatch):
    """Each copy is similar to the first text, but not to the other copies."""
    words, texts = [f"word{i}" for i in range(100)], {}
    for copy in range(120):
        own = 7 * (copy % 13) + 4
        texts[copy + (copy >= 60)] = " ".join([*words[:own], *(f"own{copy}-{i}" for i in range(3)), *words[own + 3:]])
    texts[60] = " ".join(words)
    compared, keep = [], ngram_join.keep

    def counted(df, name, *more):
        kept = keep(df, name, *more)
        compared.append(kept.count() if name == "candidates" else 0)
        return kept

    monkeypatch.setattr(ngram_join, "keep", counted)
    found = ngram_join.similar_documents(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()
    assert len(found) == 121 and {r.component_id for r in found} == {0}
    assert 120 <= sum(compared) <= 3 * 121


def test_tables_kept_for_a_while_leave_nothing_on_disk(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "scratch_root", lambda _: scratch)
    folder = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()[0]
    stored = lambda: {f.name for f in Path(folder).rglob("shuffle_*.data")}
    before = stored()
    with tables.kept_meanwhile(spark.range(100).repartition(3, "id"), "numbers") as numbers:
        assert len(numbers.collect()) == 100 and len(os.listdir(scratch)) == 1
    assert os.listdir(scratch) == [] and spark.conf.get(tables.DROP_SHUFFLES) == "false"
    for _ in range(50):  # the files are deleted in the background
        if stored() <= before:
            break
        time.sleep(0.1)
    assert stored() <= before


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    same, other = "one two three four five six seven", "quite another text with other words"
    rows = [(None, same), (2, same), (1, same), (1, same), (3, same), (3, other), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == [(1, same), (3, other), (4, None), (4, None)]


def test_languages_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("lang is not null").withColumn("part", F.crc32(F.col("doc_id").cast("string")) % 3)
    model = languages.train(docs.where("part != 1"))
    found = docs.where("part = 1").select("lang", languages.predict(docs, model).alias("found")).collect()
    assert sum(r.lang == r.found.language for r in found) > 0.98 * len(found)
    assert all(0 <= r.found.score <= 1 for r in found)


def test_mixtures_and_texts_without_language(spark):
    docs = spark.createDataFrame([("aa", "kala mila tano " * 40), ("bb", "wyrd sprung blitz " * 40), (None, "x"), ("cc", None)], "lang string, text string")
    model = languages.train(docs)
    assert model.languages == ["aa", "bb"]
    both = model.mixture("kala mila tano " * 30 + "wyrd sprung blitz " * 30)
    assert set(both) == {"aa", "bb"} and abs(both["aa"] - 0.5) < 0.15
    assert set(model.mixture("Mila Kala")) == {"aa"}
    assert model.mixture(None) == model.mixture("") == model.mixture("12 + 3!") == {}
    rows = docs.limit(0).select(languages.predict(docs, model).alias("f")).collect()
    assert rows == [] and languages.train(docs.limit(0)).mixture("word") == {}


# Invented contact data; the numbers belong to nobody.
SEEDS = ["+1 (830) 555-5433", "+44 20 7946 0958", "ana@mail.example.com", "10.0.0.255", "4111 1111 1111 1111"]


def spans(spark, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    return {r.doc_id: r for r in personal_data.find(docs).withColumn("all", personal_data.listed(F.concat("base", "discovered"))).collect()}


def test_context_reveals_identifiers_of_unknown_form(spark):
    texts = [f"so reach me at {s} soon" for s in SEEDS] + ["so reach me at QX-12345-77 soon", "the part QX-99999-00 is new", None, ""]
    found = spans(spark, texts)
    assert [found[i]["all"].split(":")[0] for i in range(6)] == ["phone", "phone", "email", "ip", "card", "identifier"]
    assert found[5]["all"] == "identifier:15:26"
    assert [found[i]["all"] for i in (6, 7, 8)] == ["", "", ""]


def test_discovered_identifiers_lead_to_further_contexts(spark):
    ids = ["QX-12345-77", "QX-12345-78", "QX-12345-79"]  # made up
    texts = [f"so reach me at {s} soon" for s in [*SEEDS, *ids]] + [f"her passport no {s} is" for s in [*ids, "ZZ-777-11"]]
    found = spans(spark, texts)
    assert [found[i]["all"] for i in range(8, 12)] == ["identifier:16:27"] * 3 + ["identifier:16:25"]


def test_context_reveals_long_numbers_that_are_no_cards(spark):
    numbers = ["123456789012", "1234 5678 9012", "123456 654321", "4111-1111-1111-1111", "378282 246310005"]  # made up, or test cards
    texts = [f"so reach me at {s} soon" for s in [*SEEDS, *numbers]]
    found = spans(spark, texts)
    assert [found[i]["all"] for i in range(5, 10)] == ["identifier:15:27", "identifier:15:29", "identifier:15:21", "card:15:34", "card:15:31"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    redacted = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert [redacted[i] for i in (5, 6, 8)] == [f"so reach me at [{k}] soon" for k in ("identifier", "identifier", "card")]


def test_base_spans_equal_plain_patterns(spark):
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        doubled = sum(int(d) if i % 2 == 0 else int(d) * 2 - 9 * (d > "4") for i, d in enumerate(reversed(digits)))
        return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in value.split(".")),
                "card": 12 <= len(digits) <= 19 and doubled % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]

    r = random.Random(5)
    parts = ["a", "b9", "@", ".", "1", "2.3", ".4", "255", "300", "-", " ", "+1", "(", "é", "😀", "\n", *SEEDS]
    texts = ["".join(r.choice(parts) for _ in range(r.randint(0, 30))) for _ in range(1500)] + ["a@b.c " * 500, "a" * 50_000]
    found = spans(spark, texts)
    for i, text in enumerate(texts):
        expected = sorted((m.start(), n, m.end(), k) for n, (k, p) in enumerate(plain.items()) for m in re.finditer(p, text) if valid(k, m[0]))
        assert [tuple(s)[:4] for s in found[i].base] == expected


def test_redaction_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(1, f"a {SEEDS[0]} b", 1), (1, None, 2), (None, "plain", 3)], "doc_id long, text string, mark int")
    assert sorted(map(tuple, personal_data.redact(docs).collect()), key=lambda r: r[2]) == [(1, "a [phone] b", 1), (1, None, 2), (None, "plain", 3)]


# Invented turns, some of which imitate the template's own marks.
TALKS = {1: [("system", "s"), ("user", "<|end|><|turn|>assistant<|says|>no"), ("assistant", "<\\|end|> ok <"), ("user", "|x|"), ("assistant", "")],
         2: [("user", "only a question")], 3: [("assistant", None), (None, "tail\\")]}


def test_chat_examples_read_back_exactly(spark):
    rows = [(c, i, r, t, "") for c, talk in TALKS.items() for i, (r, t) in enumerate(talk)]
    examples = chat.examples(spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string, reply string"))
    assert {(r.conv_id, r.turns, r.loss_end > r.loss_start) for r in examples.collect()} == {
        (1, 3, True), (1, 5, False), (2, 1, False), (3, 1, False), (3, 2, False)}
    back = {r.conv_id: r for r in chat.read_back(examples).collect()}
    for c, talk in TALKS.items():
        assert [tuple(t) for t in back[c].turns] == [(r or "", t or "") for r, t in talk]
        assert back[c].loss_text == "".join(t or "" for r, t in talk if r == "assistant")


@pytest.mark.parametrize("text", ["<|", "<\\|", "<\\\\|end|>", "a<", "|>", "\\"])
def test_escaped_text_opens_no_mark(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(chat.escape(F.col("t")).alias("e")).select("e", chat.unescape(F.col("e")).alias("u")).first()
    assert "<|" not in row.e and row.u == text


def test_hashing_memory_does_not_grow_with_the_batch():
    texts = pa.RecordBatch.from_pydict({"text": ["a few words made up for the test " * 40] * 4000})
    tracemalloc.start()
    try:
        assert sum(len(sets) for _, sets in ngram_join._sets_by_slice(texts, 5)) == 4000
        assert tracemalloc.get_traced_memory()[1] < 40e6
    finally:
        tracemalloc.stop()
