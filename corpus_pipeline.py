"""Prepare a folder's documents for training: five jobs, each on what the one before kept.

Empty tables pass through as empty ones, and documents may have further columns of any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.decontamination import decontaminate
from casebook.llm.mixing import mix_to_targets
from casebook.llm.near_duplicates import near_duplicates
from casebook.llm.quality import quality_rules
from casebook.session import stored
from casebook.llm.token_files import read_token_files, write_token_files


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules; null and empty texts do."""
    rejected = quality_rules(docs).filter("not kept").select("row_key").distinct()
    return docs.join(rejected, F.xxhash64("doc_id", "text", "source") == rejected["row_key"], "left_anti")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates, and one of repeated rows.

    Texts without words are no copies of each other and stay.
    """
    keepers = near_duplicates(docs).filter("keeper").select(F.col("row_key").alias("key")).distinct()
    keyed = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    return keyed.join(keepers, "key").dropDuplicates(["key"]).select("row.*")


def keep_unseen(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with passages of the benchmark; texts without words have none."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    leaks = decontaminate(docs, benchmark).filter("contaminated").select("row_key").distinct()
    return docs.join(leaks, F.xxhash64("doc_id", "text") == leaks["row_key"], "left_anti")


def balance(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and kinds of content meet their targets.

    Documents without tokens go; a null source or language is a value like others.
    """
    return mix_to_targets(docs).select(*docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and list where each document is in them; null texts are empty."""
    return read_token_files(write_token_files(docs)).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", keep_unseen),
    ("source mix", balance),
    ("token files", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each one's result is stored."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
