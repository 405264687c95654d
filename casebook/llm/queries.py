"""The corpus jobs applied to the tables of a folder."""

from __future__ import annotations

import hashlib
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.decontamination import decontaminate
from casebook.llm.language_model import score_texts, train
from casebook.llm.mixing import mix_to_targets
from casebook.llm.near_duplicates import near_duplicates
from casebook.llm.pseudonyms import pseudonymise
from casebook.llm.quality import quality_rules
from casebook.llm.ranked_search import ranked_search
from casebook.llm.repeated_passages import remove_repeated_passages
from casebook.llm.secrets import KINDS, scan_secrets
from casebook.llm.sentence_pieces import sentence_pieces
from casebook.llm.token_counts import token_counts
from casebook.llm.token_files import read_token_files, write_token_files
from casebook.llm.vector_codes import compress_vectors
from casebook.session import stored


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of each document and whether it stays after lines that a host repeats go."""
    return quality_rules(documents(spark, sf_dir)).drop("row_key")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over the context length."""
    return token_counts(documents(spark, sf_dir))


def token_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's place, length and checksum, read back from the token files."""
    shards = write_token_files(documents(spark, sf_dir))
    return read_token_files(shards).withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents drawn to balance sources, languages and kinds of content."""
    return mix_to_targets(documents(spark, sf_dir))


def duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's class of near duplicates and the one that may stand for it."""
    return near_duplicates(documents(spark, sf_dir)).drop("row_key")


def unique_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document stand elsewhere too, and a digest of the others."""
    cut = remove_repeated_passages(documents(spark, sf_dir))
    return cut.withColumn("kept_sha256", F.sha2("kept_text", 256)).drop("kept_text")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's words that lie in passages of the benchmark, and whose they are."""
    found = decontaminate(documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def private_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with pseudonyms in place of personal data.

    The key is the session's ``casebook.pseudonym.key``; without one, each run has its own."""
    key = spark.conf.get("casebook.pseudonym.key", None) or token_hex(32)
    return pseudonymise(documents(spark, sf_dir), key).select("doc_id", "text", "n_replaced")


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many credentials of each kind a document holds, and where."""
    found = scan_secrets(documents(spark, sf_dir))
    known = F.filter("spans", lambda s: s["kind"].isin(*KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ","
    )
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def text_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's probability under a model of four fifths of the corpus."""
    docs = documents(spark, sf_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % 5 == 1
    scored = score_texts(docs, train(docs.filter(~held_out)))
    return scored.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each embedding's code and error, its label's error, and a digest of the codebooks."""
    found = compress_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), keep=["label"])
    codes = stored(found.codes, "codes")
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    entries = ",".join(map(str, found.codebooks.ravel().tolist()))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def piece_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many SentencePiece ids each document has, and digests of them and of their text."""
    return sentence_pieces(documents(spark, sf_dir)).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = ranked_search(documents(spark, sf_dir), items)
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("key").alias("doc_id"), "score")
