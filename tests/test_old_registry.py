"""Importing a dump that has several tables' rows in one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from casebook.plans import reference_sql, writes
from casebook.schema import SCHEMAS
from casebook.sources.relational import from_dump
from compare import assert_same, duckdb_rows

REQUIRED = """
SELECT p.id, p.name, coalesce(list_sort(list(DISTINCT o.skill_id) FILTER (o.skill_id IS NOT NULL)), [])
FROM profession p LEFT JOIN old_registry o ON o.table_name = 'skill_in_profession' AND o.profession_id = p.id
GROUP BY p.id, p.name ORDER BY p.id
"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_visitors_and_professions(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert assert_same(writes.import_old_registry(spark, path), reference_sql("import_old_registry"), path) > 0
    tables = from_dump(*(spark.read.parquet(f"{path}/{t}.parquet") for t in ("old_registry", "profession")))
    for name, rows in tables.items():
        assert [(f.name, f.dataType) for f in rows.schema] == [(f.name, f.dataType) for f in SCHEMAS[name]]
    found = tables["profession"].orderBy("id").collect()
    assert [tuple(r) for r in found] == [tuple(r) for r in duckdb_rows(REQUIRED, path)[1]]
    assert any(not r.required_skill_ids for r in found) and any(r.required_skill_ids for r in found)


def test_unknown_tables_are_ignored_and_references_may_miss(spark, sf001):
    dump = spark.read.parquet(f"{sf001}/old_registry.parquet")
    row = dump.filter("table_name = 'alien_info' AND personality_id IS NOT NULL").limit(1)
    other = row.withColumn("table_name", F.lit("Alien_info"))
    lost = row.withColumn("personality_id", F.col("id"))  # names a row, but of another table
    visitors = from_dump(other.union(lost), spark.createDataFrame([], SCHEMAS["profession"]))["alien_info"].collect()
    assert len(visitors) == 1 and visitors[0].user_id is not None and visitors[0].first_name is None


def test_missing_columns_are_an_error(spark, sf001):
    dump = spark.read.parquet(f"{sf001}/old_registry.parquet")
    with pytest.raises(ValueError, match="city, skill_id"):
        from_dump(dump.drop("skill_id", "city"), dump)
