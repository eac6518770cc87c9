"""From raw documents to token ids: the stages that make a training corpus.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps, with the columns of
``docs``; the last returns their token ids and decodes them again.  ``run`` writes every stage's result to shared
storage before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, decontamination, language_id, near_dedup, pii
from tidemark.llm.common import stored
from tidemark.sources.tables import read_table


def keep_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no known language, and those without any letter."""
    return language_id.in_known_languages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that benchmark passages make up to a twentieth or more."""
    measured = decontamination.measure_overlap(docs, read_table(spark, tables_dir, "benchmark"))
    return measured.where(~F.col("contaminated")).select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind, such as <EMAIL>, and count characters anew."""
    clean = pii.find_personal_data(docs, replace=True)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document, as little-endian unsigned 32-bit integers, and the text that they decode to."""
    ids = bpe.encode(docs)
    return ids.select("doc_id", "lang", "source", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids",
                      F.col("decoded").alias("text"))


STAGES = [
    ("language", keep_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark copies", drop_benchmark_copies),
    ("personal data", replace_personal_data),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
