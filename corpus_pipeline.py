"""Prepares a document table for training: filter, deduplicate, decontaminate, encode.

Each stage takes the documents that the stage before it kept. All but the last return the
columns of ``documents``; the last returns every remaining document's token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.llm import bpe, decontamination, lines, near_duplicates, quality
from tidepool.llm.staging import staged


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose labelled neighbours are mostly good ones."""
    whole = spark.read.parquet(f"{tables}/documents.parquet")
    neighbours = quality.learn_from(whole, spark.read.parquet(f"{tables}/labels.parquet"))
    return quality.score(docs, neighbours, "__score").filter("__score >= 0.5").drop("__score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without lines that stand in an earlier place."""
    return lines.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that benchmark passages don't cover to a notable share."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Every document's id and token ids."""
    return bpe.encode(docs.select("doc_id", "text"), bpe.vocabulary_path()).select("doc_id", "token_ids")


STAGES = [
    ("quality", keep_good_quality),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the whole table, each written before the next one starts."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
