"""Idempotent micro-batch sinks for ``foreachBatch``.

A micro-batch writes each of its outputs to ``<sink>/<name>/batch_id=<id>`` with
overwrite.  If the batch is replayed after a failure or restart, Structured Streaming
hands it the same rows and the same id, so the replay replaces the folder instead of
adding rows.  Readers see every batch's rows through ordinary Parquet partition
discovery; ``read_batch`` reads a single one's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casebook.session import path_exists, stored

BATCH = "batch_id"
#: Fewer rows than this are not worth a file of their own.
ROWS_A_WRITER = 10_000


def batch_path(sink: str, name: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/{name}/{BATCH}={batch_id}"


def dealt_by_share(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` dealt to tasks by ``columns``, each value to as many as its share of the rows calls for.

    Adaptive execution does not split partitions inside a stream, and a live batch may have a
    single day's rows.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(*(F.col(c).alias(f"_{c}") for c in columns)).agg(F.count(F.lit(1)).alias("_n"))
    counts = stored(counts, "batch-shares")
    total = counts.agg(F.sum("_n")).first()[0] or 1
    share = F.least(F.ceil(F.col("_n") * tasks / total), F.ceil(F.col("_n") / ROWS_A_WRITER))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    dealt = df.join(counts.withColumn("_share", share), same, "left").withColumn(
        "_writer", F.pmod(F.monotonically_increasing_id(), F.col("_share"))
    )
    return dealt.repartition(tasks, *columns, "_writer").select(*df.columns)


def write_batch(df: DataFrame, sink: str, name: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = dealt_by_share(df, partition_by).write.mode("overwrite").partitionBy(*partition_by)
    writer.parquet(batch_path(sink, name, batch_id))


def read_output(spark: SparkSession, sink: str, name: str, schema: T.StructType) -> DataFrame:
    """Every batch's rows of output ``name`` (empty, with ``schema``, before the first)."""
    folder = f"{sink.rstrip('/')}/{name}"
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType(), True)])
    if not path_exists(spark, folder):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(folder)


def read_batch(spark: SparkSession, sink: str, name: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The rows that one batch wrote."""
    return spark.read.schema(schema).parquet(batch_path(sink, name, batch_id))
