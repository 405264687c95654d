"""Cascading delete over the registry's foreign keys.

Deletion follows every ``cascade`` edge transitively, nulls ``set null`` references of
surviving rows and takes deleted ids out of arrays of keys; when several apply to a row,
deletion wins.  Tables are visited parents first (the key graph is acyclic), so one pass
settles everything.  Each table's set of deleted ids is stored: it is reused by every
child table, the plan of a deep chain (account, form, request ...) is not recomputed per
child, and the planner knows its size, so dropping a few rows does not shuffle a large
child table.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.schema import ARRAY_KEYS, FOREIGN_KEYS, delete_order
from casebook.session import stored

Db = Mapping[str, DataFrame]

@dataclass
class Deletion:
    deleted: dict[str, DataFrame]
    nulled: dict[str, DataFrame]
    tables: dict[str, DataFrame]
    shortened: dict[str, DataFrame] = field(default_factory=dict)

    def affected(self) -> DataFrame:
        """(table_name, row_id, action): one row per deleted or nulled row, and per row
        that lost ids from an array (``shortened``)."""
        parts = []
        for name, ids in self.deleted.items():
            parts.append(ids.select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"), F.lit("deleted").alias("action")))
        for name, rows in self.nulled.items():
            parts.append(
                rows.select("id").distinct().select(
                    F.lit(name).alias("table_name"), F.col("id").alias("row_id"), F.lit("nulled").alias("action")
                )
            )
        for name, rows in self.shortened.items():
            parts.append(rows.select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"), F.lit("shortened").alias("action")))
        return _union(parts)

    def changes(self) -> DataFrame:
        """(table_name, row_id, action, changed_columns): one row per deleted row, and per
        kept row that lost a reference with the sorted names of the columns it lost it from."""
        gone = [
            ids.select(
                F.lit(name).alias("table_name"),
                F.col("id").alias("row_id"),
                F.lit("deleted").alias("action"),
                F.lit(None).cast("array<string>").alias("changed_columns"),
            )
            for name, ids in self.deleted.items()
        ]
        lost = [rows.select(F.lit(name).alias("table_name"), "id", "column_name") for name, rows in self.nulled.items()]
        lost += [
            self.shortened[fk.table].select(F.lit(fk.table).alias("table_name"), "id", F.lit(fk.column).alias("column_name"))
            for fk in ARRAY_KEYS
            if fk.table in self.shortened
        ]
        if lost:
            changed = _union(lost).groupBy("table_name", F.col("id").alias("row_id")).agg(
                F.lit("changed").alias("action"), F.sort_array(F.collect_set("column_name")).alias("changed_columns")
            )
            gone.append(changed)
        return _union(gone)


def cascade_delete(db: Db, table: str, keys: DataFrame) -> Deletion:
    """Delete the rows of ``table`` whose ``id`` is in ``keys`` and everything that
    depends on them."""
    return delete_rows(db, {table: keys})


def delete_rows(db: Db, orders: Mapping[str, DataFrame]) -> Deletion:
    """Delete rows of several tables at once: ``orders`` holds ids (``id``) by table.

    Repeated ids, and ids that the table does not hold, change nothing."""
    deleted: dict[str, DataFrame] = {}
    for name in delete_order():
        parts = []
        if name in orders:
            parts.append(db[name].join(orders[name].select("id"), "id", "left_semi").select("id"))
        for fk in FOREIGN_KEYS:
            if fk.table == name and fk.on_delete == "cascade" and fk.parent in deleted:
                parents = deleted[fk.parent].select(F.col("id").alias(fk.column))
                parts.append(db[name].join(parents, fk.column, "left_semi").select("id"))
        if parts:
            deleted[name] = stored(_union(parts).distinct(), f"deleted-{name}")
    nulled: dict[str, DataFrame] = {}
    tables: dict[str, DataFrame] = {}
    for name in delete_order():
        rows = db[name]
        if name in deleted:
            rows = rows.join(deleted[name], "id", "left_anti")
        edges = [fk for fk in FOREIGN_KEYS if fk.table == name and fk.on_delete == "set null" and fk.parent in deleted]
        hits = []
        for fk in edges:
            gone = deleted[fk.parent].select(F.col("id").alias(fk.column), F.lit(True).alias(f"_gone_{fk.column}"))
            rows = rows.join(gone, fk.column, "left")
            hits.append(rows.filter(F.col(f"_gone_{fk.column}")).select("id", F.lit(fk.column).alias("column_name")))
        if edges:
            nulled[name] = _union(hits)
            for fk in edges:
                rows = rows.withColumn(
                    fk.column, F.when(F.col(f"_gone_{fk.column}"), F.lit(None)).otherwise(F.col(fk.column)).cast("long")
                ).drop(f"_gone_{fk.column}")
            rows = rows.select(*db[name].columns)
        tables[name] = rows
    shortened: dict[str, DataFrame] = {}
    for fk in ARRAY_KEYS:
        if fk.parent in deleted:
            tables[fk.table], shortened[fk.table] = _take_out(tables[fk.table], fk.column, deleted[fk.parent])
    return Deletion(deleted, nulled, tables, shortened)


def _take_out(table: DataFrame, column: str, gone: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``table`` without the ids of ``gone`` in its array ``column``, and the rows' ids that changed."""
    lost = (
        table.select("id", F.explode(column).alias("_parent"))
        .join(gone.select(F.col("id").alias("_parent")), "_parent", "left_semi")
        .groupBy("id")
        .agg(F.collect_set("_parent").alias("_lost"))
    )
    kept = F.filter(column, lambda parent: ~F.coalesce(F.array_contains("_lost", parent), F.lit(False)))
    rows = table.join(lost, "id", "left").withColumn(column, kept).select(*table.columns)
    return rows, lost.select("id")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def accounts_without_roles(db: Db) -> DataFrame:
    """Accounts that no role grant names."""
    granted = db["user_roles"].filter(F.col("user_id").isNotNull()).select(F.col("user_id").alias("id")).distinct()
    return db["app_user"].select("id").join(granted, "id", "left_anti")


def purge_accounts_without_roles(db: Db) -> Deletion:
    return cascade_delete(db, "app_user", accounts_without_roles(db))
