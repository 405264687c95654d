"""Sinks: job outputs, full snapshot refreshes and JSON exports.

Plain Parquet has no row-level update, so a workflow writes its changed tables as new
datasets into a fresh folder and never touches what it read.  A refreshed snapshot is
published by writing its manifest last: readers pick the newest snapshot that has one,
so they keep seeing the old snapshot until every table of the new one is written.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casebook.schema import TABLES

# How each table is laid out when a snapshot is written.
PARTITIONING: dict[str, list[str]] = {
    "tracking_report": ["report_date"],
    "request": ["type_id", "status_id"],
}

# Keys each table is sorted on inside its files when a snapshot is written, so Parquet
# min/max statistics let a lookup by that key skip most row groups: the registry's
# lookups by (agent, visitor) pair, by account, by visitor and by assignment.
SORTING: dict[str, list[str]] = {
    "agent_alien": ["agent_info_id", "alien_info_id"],
    "alien_info": ["user_id"],
    "warning": ["alien_id"],
    "tracking_report": ["agent_alien_id"],
    "alien_form": ["user_id"],
    "user_roles": ["user_id"],
}

MANIFEST = "_manifest"


def write_parquet(
    df: DataFrame, path: str, partition_by: list[str] | None = None, sort_by: list[str] | None = None
) -> str:
    """Write ``df`` to a new Parquet dataset.  With ``partition_by`` rows are first
    rebalanced on those columns, so each task writes few directories and AQE splits a
    partition value that holds many rows instead of writing it from one task.  With
    ``sort_by`` each task sorts its rows (no extra shuffle) before writing."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*(partition_by or []), *sort_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def append_rows(df: DataFrame, root: str, table: str) -> str:
    """Append rows to a stored table of the snapshot at ``root``, in the table's layout.

    Rows are conformed to the declared schema first; a partitioned table receives new
    files in its partition folders and keeps its old ones.
    """
    from casebook.operators.workflows import conform

    path = f"{root.rstrip('/')}/{table}.parquet"
    rows = conform(df, table)
    partition_by = PARTITIONING.get(table)
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    if table in SORTING:
        rows = rows.sortWithinPartitions(*(partition_by or []), *SORTING[table])
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_outcome(outcome, folder: str, partitioning: dict[str, list[str]] | None = None) -> dict[str, str]:
    """Write an Outcome's results, rejects and tables under ``folder``; return the paths."""
    partitioning = partitioning or {}
    paths = {"results": write_parquet(outcome.results, f"{folder}/results.parquet")}
    if outcome.rejects is not None:
        paths["rejects"] = write_parquet(outcome.rejects, f"{folder}/rejects.parquet")
    for name, df in {**outcome.appends, **outcome.replaces}.items():
        kind = "appended" if name in outcome.appends else "replaced"
        paths[name] = write_parquet(df, f"{folder}/{kind}/{name}.parquet", partitioning.get(name))
    return paths


def replace_tables(spark: SparkSession, db, target: str) -> DataFrame:
    """Write every table of ``db`` as a new snapshot under ``target`` and publish it.

    Reports are partitioned by ``report_date`` and requests by type and status, and
    tables are sorted inside their files on their lookup keys (``SORTING``).  The
    manifest holding each table's written row count goes last.
    """
    snapshot = f"{target.rstrip('/')}/snapshot={uuid.uuid4().hex}"
    counts = []
    for name in TABLES:
        path = write_parquet(db[name], f"{snapshot}/{name}.parquet", PARTITIONING.get(name), SORTING.get(name))
        counts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        ))
    manifest = counts[0]
    for part in counts[1:]:
        manifest = manifest.unionByName(part)
    manifest = manifest.withColumn("published_at", F.current_timestamp())
    write_parquet(manifest.coalesce(1), f"{snapshot}/{MANIFEST}")
    return spark.read.parquet(f"{snapshot}/{MANIFEST}").select("table_name", "n_rows")


def current_snapshot(spark: SparkSession, target: str) -> str | None:
    """The newest published snapshot folder under ``target``, or None."""
    try:
        manifests = spark.read.parquet(f"{target.rstrip('/')}/snapshot=*/{MANIFEST}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = (
        manifests.select(F.input_file_name().alias("f"), "published_at")
        .orderBy(F.desc("published_at"))
        .first()
    )
    if row is None:
        return None
    return row["f"].rsplit(f"/{MANIFEST}/", 1)[0]


def export_json(df: DataFrame, path: str) -> str:
    """JSON lines with ISO dates, arrays as JSON arrays, binary as base64 and NULL fields
    written out rather than dropped."""
    (
        df.write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss")
        .json(path)
    )
    return path


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("dateFormat", "yyyy-MM-dd").json(path)
