"""The corpus pipeline's stages on a small table made up for the test."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

WORDS = {"en": "the river runs through green hills and people walk along it every morning before work",
         "de": "der fluss zieht durch grüne hügel und die leute gehen jeden morgen vor der arbeit daran entlang"}


@pytest.fixture(scope="module")
def docs(spark):
    def text(lang, n):
        words = WORDS[lang].split()
        return " ".join(words[(i * (n + 2) + n) % len(words)] for i in range(40))

    rows = [(i, text(lang, i), lang if i % 4 else None, "web", 0, "own") for i, lang in enumerate(["en", "de"] * 8)]
    rows += [(100, None, None, None, None, None), (101, "", "en", "web", 0, "own"), (102, "12 34 !", None, "web", 7, "own"),
             (103, rows[3][1], "de", "other", 1, "own"), (104, "write to ann@example.org or +49 30 1234567", "en", "web", 1, "own")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, found string").repartition(3)


def test_languages_reject_texts_without_letters_and_keep_extra_columns(spark, docs):
    kept = pipeline.identify_languages(spark, docs, "")
    assert kept.columns == docs.columns
    rows = {r.doc_id: r for r in kept.collect()}
    assert set(rows) == {*range(16), 103, 104}
    assert all(r.found == "own" for r in rows.values())
    assert all(rows[i].lang == ("en", "de")[i % 2] for i in range(16))


def test_one_of_each_group_of_copies_stays(spark, docs):
    kept = {r.doc_id for r in pipeline.drop_near_duplicates(spark, docs, "").collect()}
    assert 3 in kept and 103 not in kept and {100, 101} <= kept


def test_redaction_keeps_every_row(spark, docs):
    done = pipeline.redact_personal_data(spark, docs, "")
    assert done.columns == docs.columns and done.count() == docs.count()
    row = done.where("doc_id = 104").first()
    assert "ann@example.org" not in row.text and "1234567" not in row.text and row.n_chars == len(row.text)
    assert done.where("doc_id = 100").first().text is None


def test_whole_pipeline_packs_what_the_stages_keep(spark, docs, scratch):
    docs.write.parquet(f"{scratch}/documents.parquet")
    packed = pipeline.run(spark, scratch)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").isEmpty()
    kept = {r.doc_id for r in packed.collect()}
    assert 104 in kept and not kept & {100, 101, 102, 103}


def test_pipeline_of_an_empty_table(spark, docs, scratch):
    docs.limit(0).write.parquet(f"{scratch}/documents.parquet")
    assert pipeline.run(spark, scratch).collect() == []
