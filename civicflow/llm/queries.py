"""The operators of this subpackage applied to the tables of a data folder.

Each function takes the session and the folder and returns a DataFrame over all
rows of its tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import (
    bpe,
    license_scan,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash,
    token_alignment,
    vector_search,
    web_archive,
)
from civicflow.sources.tables import read_table

#: Texts with at least this probability of good quality are accepted.
ACCEPTED_SCORE = 0.3
#: A document's labels train the classifier unless its key falls in fold 0 of 5.
FOLDS = 5
TOKENIZER = "word_bpe_49k.json"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
DOCUMENT_END = 2


def tokenizer_file() -> str:
    """The word-level byte-pair tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def held_out(key: str = "doc_id"):
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def quality_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> quality_classifier.QualityModel:
    """Classifier of the labelled quality, trained on ``docs`` outside the held-out fold."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return quality_classifier.fit(docs, labels, "quality")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality, and whether that suffices to keep it."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality_classifier.with_scores(docs.select("doc_id", "text"), quality_model(spark, data_dir, docs))
    return scored.select("doc_id", held_out().alias("held_out"), "score").withColumn(
        "predicted", (F.col("score") >= ACCEPTED_SCORE).cast("int"))


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the text they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.round_trip_digests(docs, tokenizer_file()).drop("text")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.pack(read_table(spark, data_dir, "documents"), tokenizer_file(), DOCUMENT_END)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and the smallest document among its near duplicates."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")).select(
        "doc_id", "fingerprint", "component_id")


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of each document's text and the verdict of the quality rules."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_rules.quality_report(docs).drop("text")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts per kind, all spans, and a digest of the fixed kinds' spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kinds = tuple(personal_data.PATTERNS)
    found = personal_data.with_spans(docs, personal_data.fit(docs))
    return found.select(
        "doc_id", *[F.size(f"personal.{kind}").cast("long").alias(f"n_{kind}") for kind in kinds],
        F.sha2(personal_data.span_list(kinds), 256).alias("base_sha256"),
        personal_data.span_list((*kinds, "other")).alias("spans"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one, by inner product."""
    return vector_search.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names in set phrases or quotes from their notices."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return license_scan.with_licenses(docs).drop("text")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to web archives and reads every capture back through the index."""
    pages = read_table(spark, data_dir, "pages")
    archive = web_archive.write_archive(pages)
    wanted = pages.select(web_archive.index_keys(F.col("url"), F.col("page_id")).alias("index_key"))
    number = pages.schema["page_id"].dataType
    return web_archive.read_captures(archive, wanted).select(
        F.col("record_key").cast(number).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(number).alias("refers_to"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: counts of the general kinds, a digest of their spans, and all spans."""
    found = secret_scan.with_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = [rule.kind for rule in secret_scan.GENERAL_RULES]

    def of_kinds(*wanted: str):
        return F.filter("secrets", lambda s: s["kind"].isin(*wanted))

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(secret_scan.span_list(of_kinds(*kinds)), 256).alias("base_sha256"),
                        secret_scan.span_list(F.col("secrets")).alias("spans"))


def aligned_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in each document, and how common its linked pairs are."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = token_alignment.align(docs, os.path.join(folder, BYTE_LEVEL_TOKENIZER), os.path.join(folder, PIECE_TOKENIZER))
    return found.documents.drop("text")
