"""Key allocation: gap-free positions, new surrogate ids and free nicknames.

``positions`` numbers rows 1..n in a stated total order without moving all rows into one
task.  Rows are range-partitioned on the order, the partitioned data is checkpointed so
the partition of every row is fixed, partition sizes are counted (one small row per
partition), and each row's position is the rows before its partition plus its row number
inside the partition.  The result depends only on the order, never on the input's
partitioning.  ``positions_within`` numbers the rows of each key in the same way, so that even
a key with most of the rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.nicknames import nickname
from casebook.session import checkpoint_dir

_PID = "_casebook_pid"


def _order_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def positions(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "position",
    buckets: int | None = None,
    distinct: bool = False,
) -> DataFrame:
    """``df`` with a 1-based position column following ``order``, which must be total.

    ``buckets`` is the number of range partitions (default: the shuffle partitions).  With
    ``distinct`` equal rows are numbered as one; they meet in a range anyway, so that no other
    shuffle is needed to find them.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _order_columns(order)
    ranged = df.repartitionByRange(buckets, *cols)
    if distinct:
        ranged = ranged.distinct()
    ranged = ranged.withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)
    sizes = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    # One row per range partition: a window over it is bounded by ``buckets``.
    offsets = sizes.select(
        _PID,
        (F.sum("_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, subset=["_before"])
    # The checkpointed partitions keep their index, so after sorting each partition the
    # row number inside it is the low part of monotonically_increasing_id: no shuffle.
    numbered = ranged.sortWithinPartitions(*cols).withColumn(
        "_row", F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33) + 1
    )
    return (
        numbered.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col("_before") + F.col("_row"))
        .drop(_PID, "_before", "_row")
    )


def _numberer(before: dict[int, tuple[int, int]], key: str, name: str):
    """Numbers sorted rows within runs of one key; ``before`` has each partition's first key and
    how many of its rows earlier partitions hold."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not len(batch):
                continue
            last, count = before[batch.column(_PID)[0].as_py()] if last is None else (last, count)
            keys = batch.column(key).to_numpy()
            begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            lengths = np.diff(np.append(begins, len(keys)))
            number = np.arange(1, len(keys) + 1) - np.repeat(begins, lengths)
            if keys[0] == last:
                number[: lengths[0]] += count
            last, count = keys[-1], number[-1]
            yield batch.drop_columns([_PID]).append_column(name, pa.array(number))

    return number


def positions_within(
    df: DataFrame, key: str, order: Sequence[str], name: str = "position", buckets: int | None = None
) -> DataFrame:
    """``df`` with each row's 1-based position among the rows that share ``key``.

    ``key`` is a long column without NULLs, and ``order`` is total within it.  Rows are sorted by
    key and order over all tasks; a key that goes on over several partitions takes its count
    along, for which the driver gets one row for each partition.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    if buckets is None:
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(buckets, key, *order).withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)
    counts = ranged.groupBy(_PID, key).agg(F.count(F.lit(1)).alias("_n"))
    ends = counts.groupBy(_PID).agg(F.min(key).alias("first"), F.max(F.struct(F.col(key).alias("key"), "_n")).alias("last"))
    before, last, count = {}, None, 0
    for part in ends.orderBy(_PID).collect():
        carried = count if part.first == last else 0
        before[part[_PID]] = part.first, carried
        last, count = part["last"]
        count += carried if part.first == last else 0
    schema = df.select("*", F.lit(0).cast("long").alias(name)).schema
    return ranged.sortWithinPartitions(key, *order).mapInArrow(_numberer(before, key, name), schema)


def allocate_ids(rows: DataFrame, order: Sequence[str | Column], high_water: int, name: str = "new_id") -> DataFrame:
    """New surrogate keys ``high_water + position``, gap-free, in ``order``."""
    placed = positions(rows, order, name="_position")
    return placed.withColumn(name, F.lit(high_water).cast("long") + F.col("_position")).drop("_position")


def high_water_mark(df: DataFrame, column: str = "id") -> int:
    """The largest key in use (0 for an empty table)."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def living_nicknames(agent_info: DataFrame) -> DataFrame:
    return agent_info.filter(F.col("is_alive")).select("nickname").distinct()


def free_nicknames(agent_info: DataFrame, n: int) -> DataFrame:
    """The first ``n`` names of A..Z, AA.. not held by a living agent record, ranked 1..n.

    At most as many sequence names are taken as there are distinct living nicknames, so
    the first ``n`` free names lie among the first ``taken + n`` names of the sequence.
    """
    spark = agent_info.sparkSession
    taken = living_nicknames(agent_info)
    n_taken = taken.count()
    candidates = spark.range(1, n_taken + n + 1).select(F.col("id").alias("k"), nickname("id").alias("nickname"))
    free = candidates.join(taken, "nickname", "left_anti")
    ranked = positions(free, ["k"], name="rank")
    return ranked.filter(F.col("rank") <= n).select(F.col("rank").cast("long"), "nickname")


def nickname_capacity(agent_info: DataFrame) -> DataFrame:
    """Nickname lengths used by living agents that still have free names of that length.

    The output has one row per distinct length, so its rank is a window over a handful
    of rows.
    """
    used = (
        agent_info.filter(F.col("is_alive"))
        .groupBy(F.length("nickname").alias("nick_len"))
        .agg(F.count(F.lit(1)).alias("used"))
    )
    capacity = F.when(F.col("nick_len") <= 13, F.pow(F.lit(26), F.col("nick_len")).cast("long"))
    open_lengths = used.withColumn("capacity", capacity).filter(
        F.col("capacity").isNull() | (F.col("used") < F.col("capacity"))
    )
    return open_lengths.select(
        F.col("nick_len").cast("int"),
        "used",
        "capacity",
        F.row_number().over(Window.orderBy("nick_len")).cast("long").alias("rank"),
    )


def report_ids(db: Mapping[str, DataFrame], high_water: int | None = None) -> DataFrame:
    """New ids for every distinct report, above ``high_water``, in (filed_at, id) order."""
    reports = db["tracking_report"].select("id", "filed_at").dropDuplicates(["id"])
    if high_water is None:
        high_water = high_water_mark(db["tracking_report"])
    placed = allocate_ids(reports, ["filed_at", "id"], high_water)
    return placed.select(F.col("id").alias("report_id"), "new_id")
