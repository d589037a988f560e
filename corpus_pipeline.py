"""Turns a raw document table into packed training sequences, stage by stage.

Every stage takes what the stage before it kept: quality rules and the quality
classifier drop bad texts, near-duplicate groups are reduced to one document,
personal data is masked, and the rest is packed into token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import packing, personal_data, quality_classifier, quality_rules, simhash
from civicflow.llm.queries import ACCEPTED_SCORE, DOCUMENT_END, quality_model, tokenizer_file
from civicflow.llm.storage import stored
from civicflow.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.keep_good_texts(docs)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on those of them with labels, accepts."""
    scored = quality_classifier.with_scores(docs, quality_model(spark, sf_dir, docs), score_col="__score")
    return scored.where(F.col("__score") >= ACCEPTED_SCORE).drop("__score")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind, and their lengths brought up to date."""
    return personal_data.redacted(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents, with their token ids, in training sequences."""
    return packing.pack(docs, tokenizer_file(), DOCUMENT_END)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near duplicates", drop_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
