"""The corpus operators over the tables ``documents``, ``embeddings``, ``pages`` and
``conversations`` of a folder, each with a digest of its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.llm import alignment, hilbert_search, languages, merkle, near_vectors, ngram_join, packing, personal_data, token_counts, token_files, warc
from vigilake.llm.byte_bpe import ByteBpe
from vigilake.llm.tables import tokenizer_file

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text encoded with the byte-level vocabulary and decoded again."""
    docs = _table(spark, folder, "documents").select("doc_id", ByteBpe(spark).round_trip("text").alias("found")).select("doc_id", "found.*")
    return docs.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as packed token files in order of ``doc_id`` and read back."""
    files = token_files.write_token_files(_table(spark, folder, "documents"), tokenizer_file(WORD_VOCABULARY), end_id=2)
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    placed = packing.pack(_table(spark, folder, "documents"), tokenizer_file(WORD_VOCABULARY), end_id=1, capacity=4096)
    return placed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as web archives and assembled again from the records."""
    response = warc.captures(warc.read_records(warc.write_archives(_table(spark, folder, "pages")))).select("response.*", "metadata")
    key = F.regexp_extract(F.col("metadata.payload").cast("string"), r"key: (-?\d+)", 1)
    revisit = F.col("type") == "revisit"
    return response.select(
        F.nullif(key, F.lit("")).cast("long").alias("page_id"),
        F.when(revisit, F.regexp_extract("http", r"Content-Length: (\d+)", 1).cast("long")).otherwise(F.octet_length("payload")).alias("payload_bytes"),
        F.when(revisit, F.substring_index("payload_digest", ":", -1)).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.when(revisit, F.regexp_extract("refers_to", r"urn:capture:(-?\d+):", 1).cast("long")).alias("refers_to"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labels of two thirds of them."""
    docs = _table(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = languages.train(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", languages.predict(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.mixture")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by a Jaccard similarity of 0.8 on five-word shingles."""
    return ngram_join.similar_documents(_table(spark, folder, "documents"), words=5, percent=80)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, searched among all."""
    return hilbert_search.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors with the same label and a cosine of 0.93 or more."""
    return near_vectors.near_duplicates(_table(spark, folder, "embeddings"), least=0.93)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, and places by fixed pattern and in all."""
    found = personal_data.find(_table(spark, folder, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(personal_data.listed(F.col("base")), 256).alias("base_sha256"),
                        personal_data.listed(F.array_sort(F.concat("base", "discovered"))).alias("spans"))


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proof of every document, tried on documents of which half lost their line ends."""
    docs = _table(spark, folder, "documents")
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaf = merkle.leaf_digest(*columns, F.col("text"))
    tampered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    replacement = F.when(tampered, merkle.leaf_digest(*columns, F.replace("text", F.lit("\n"), F.lit("")))).otherwise(leaf)
    proofs = merkle.manifest(docs, "source", "doc_id", leaf, replacement)
    return proofs.select("doc_id", "leaf", "subroot", "root", F.sha2("proof", 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1024."""
    counts = token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_file(BYTE_VOCABULARY))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of a byte-level and a piece vocabulary aligned over every document."""
    return alignment.align_tokens(_table(spark, folder, "documents"), tokenizer_file(BYTE_VOCABULARY), tokenizer_file(PIECE_MODEL))
