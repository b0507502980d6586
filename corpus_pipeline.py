"""Prepares a corpus for training: from raw documents to packed token sequences.

Every stage takes all documents that the one before kept and returns them in the same
columns; the last returns the packed pieces. Each result is written before the next stage
starts, so a lost executor or a failed stage never costs more than that stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.llm import languages, ngram_join, packing, personal_data
from vigilake.llm.tables import keep, tokenizer_file


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language (null texts and texts without a letter) and fill in
    missing languages. Learned from the documents that have one; repeated rows are kept."""
    model = languages.train(docs)
    if not model.languages:  # nothing to learn from: only what holds no letter is rejected
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct("*").alias("doc"), languages.predict(docs, model)["language"].alias("found"))
    lang = F.coalesce("doc.lang", "found").alias("lang")
    return found.where(F.col("found") != languages.UNKNOWN).select(*(lang if c == "lang" else f"doc.`{c}`" for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row, that with the smallest ``doc_id``, of each group with a similarity of 0.8 or
    more on five-word shingles. Rows are told apart even if they share an id or have none;
    those without words all stay."""
    rows = keep(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-documents")
    groups = ngram_join.similar_documents(rows.select("row", "doc.text"), words=5, percent=80, key="row")
    own = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    first = groups.join(rows.select("row", "doc.doc_id"), "row").groupBy("component_id").agg(F.min(own).alias("first"))
    return rows.join(first.select("first.row").hint("shuffle_hash"), "row", "left_semi").select("doc.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind; no document is dropped and null texts stay null."""
    docs = personal_data.redact(docs)
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise all documents and pack them into sequences of at most 4096 tokens."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=4096)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("languages", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name)
    return docs
