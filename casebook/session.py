"""Spark session settings and the shared folders jobs write to.

Jobs never pick a machine-local folder on a cluster.  Lineage is cut with
``DataFrame.checkpoint()`` into the folder the cluster names in ``spark.checkpoint.dir``;
job outputs go under ``casebook.output.dir`` or, when that is unset, under a
``casebook-output`` folder beside the checkpoint folder.  Only a local session that has
neither setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "casebook.output.dir"


def build_session(
    master: str = "local[*]",
    app_name: str = "casebook",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """A session tuned for these jobs: AQE with skew-join splitting, UTC, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        # Small shuffles still spread over the cores: a date-partitioned write of a small
        # table would otherwise land in one task that writes every date folder in turn.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64KB")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "4")
        .config("spark.sql.parquet.filterPushdown", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` when needed.

    On a local session with no setting at all a fresh temporary folder is used; on a
    cluster the setting is required, since a machine-local folder would not survive the
    loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        configured = tempfile.mkdtemp(prefix="casebook-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_folder(df: DataFrame, name: str) -> str:
    """A new path beside the session's checkpoints; nothing exists there yet."""
    return f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"


_passing: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("passing", default=None)


@contextmanager
def passing_tables() -> Iterator[None]:
    """Delete the tables that ``stored`` writes in this block, or decorated function, at its end.

    For jobs whose results are written elsewhere by then.  Only folders made inside the block
    are deleted; tables of an inner block go with that one.
    """
    made: list[tuple[SparkSession, str]] = []
    token = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(token)
        for spark, path in made:
            hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder beside the session's checkpoints and read it back.

    What is read from the result is computed once and survives the loss of an executor.
    Unlike a checkpoint, its size is known to the planner, which broadcasts it into joins
    when it is small enough and shuffles it otherwise.  The table stays until its folder is
    cleared, unless it is written inside ``passing_tables``.
    """
    path = shared_folder(df, name)
    made = _passing.get()
    if made is not None:
        made.append((df.sparkSession, path))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Let only tables that a shuffle has shown to hold less than 1 MB be broadcast in this block.

    Planned broadcasts go by the size of files.  Millions of ids fit into a few compressed MB, but
    take a hundred times that in the driver, which has many of them at once in a job with many joins.
    """
    planned, measured = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"
    before = {key: spark.conf.get(key, None) for key in (planned, measured)}
    spark.conf.set(measured, "1MB")
    spark.conf.set(planned, "-1")
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def output_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job``; never an existing path."""
    root = spark.conf.get(OUTPUT_CONF, None)
    if not root:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            root = configured.rstrip("/") + "-casebook-output"
        elif _is_local(spark):
            root = tempfile.mkdtemp(prefix="casebook-output-")
        else:
            raise RuntimeError(f"set {OUTPUT_CONF} or spark.checkpoint.dir to a shared folder")
    return f"{root.rstrip('/')}/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """The file-system path of a ``file:`` URI, for local bookkeeping only."""
    return path[len("file:") :] if path.startswith("file:") else path


def exists(path: str) -> bool:
    return os.path.exists(local_path(path))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))
