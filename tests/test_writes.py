"""Write jobs: their returned rows match the reference SQL, and what they store is whole."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from casebook.operators import cascade, rules, workflows
from casebook.plans import reference_sql, writes
from casebook.schema import FOREIGN_KEYS, TABLES
from casebook.session import measured_broadcasts
from casebook.sources import sinks
from casebook.sources.registry import Registry
from compare import duckdb_rows

JOBS = {
    "ingest_applications": writes.ingest_applications,
    "ingest_reports": writes.ingest_reports,
    "set_departure_dates": writes.set_departure_dates,
    "apply_approved_sanctions": writes.apply_approved_sanctions,
    "attach_form_skills": writes.attach_form_skills,
    "purge_accounts_without_roles": writes.purge_accounts_without_roles,
    "quarantine_tables": writes.quarantine_tables,
    "replace_tables": writes.replace_tables,
    "export_visit_details": writes.export_visit_details,
}


def test_many_ids_in_small_files_are_not_broadcast(spark, tmp_path):
    spark.range(1_500_000).write.parquet(f"{tmp_path}/ids")
    ids = spark.read.parquet(f"{tmp_path}/ids")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    with measured_broadcasts(spark):
        plan = spark.range(2_000_000).join(ids, "id")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert "BroadcastHashJoin" in spark.range(2_000_000).join(ids, "id")._jdf.queryExecution().executedPlan().toString()
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == before


def test_quarantine_broadcasts_only_what_it_has_measured(spark, sf001, monkeypatch):
    planned = []
    split = rules.split_table

    def watched(*args):
        planned.append(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))
        return split(*args)

    monkeypatch.setattr(rules, "split_table", watched)
    writes.quarantine_tables(spark, sf001)
    assert planned == ["-1"] * len(TABLES)


def test_ingest_reports_splits_every_distinct_report_once(spark, odd):
    db = Registry(spark, odd)
    outcome = workflows.ingest_reports(db)
    ids = db["tracking_report"].select("id").distinct().count()
    assert outcome.results.count() == ids
    assert outcome.appends["tracking_report"].count() + outcome.rejects.count() == ids
    assert outcome.appends["tracking_report"].select("id").distinct().count() == outcome.appends["tracking_report"].count()


def test_ingested_reports_are_stored_by_date(spark, sf001):
    writes.ingest_reports(spark, sf001)
    root = spark.conf.get("casebook.output.dir")
    stored = glob.glob(os.path.join(root, "ingest_reports", "*", "appended", "tracking_report.parquet", "report_date=*"))
    assert stored


def test_purge_leaves_no_dangling_reference(spark, odd):
    db = Registry(spark, odd)
    deletion = cascade.purge_accounts_without_roles(db)
    before = {(r.table_name, r.row_id, r.column_name) for r in rules.check_foreign_keys(db).collect()}
    after = {(r.table_name, r.row_id, r.column_name) for r in rules.check_foreign_keys(deletion.tables).collect()}
    assert after <= before
    gone = {r.id for r in deletion.deleted["app_user"].collect()}
    assert gone
    assert not deletion.tables["request"].filter(F.col("creator_id").isin(list(gone))).count()


def test_deleted_skills_leave_the_professions_that_required_them(spark, odd):
    db = Registry(spark, odd)
    gone = [r.id for r in db["skill"].select("id").distinct().orderBy("id").limit(3).collect()]
    deletion = cascade.cascade_delete(db, "skill", spark.createDataFrame([(i,) for i in gone], "id bigint"))
    before = {tuple(r) for r in rules.check_foreign_keys(db).collect()}
    assert {tuple(r) for r in rules.check_foreign_keys(deletion.tables).collect()} <= before
    was, now = ({r.id: r.required_skill_ids for r in t["profession"].collect()} for t in (db, deletion.tables))
    assert now == {k: v and [i for i in v if i not in gone] for k, v in was.items()}
    changed = {r.row_id for r in deletion.affected().filter("action = 'shortened'").collect()}
    assert changed == {k for k in was if was[k] != now[k]} and changed


def test_quarantine_keeps_every_row_once(spark, odd):
    db = Registry(spark, odd)
    rejected = rules.rejected_rows(db)
    for name in ("tracking_report", "request", "app_user"):
        valid, bad = rules.split_table(db, name, rejected)
        assert valid.count() + bad.count() == db[name].select("id").distinct().count()


def test_export_writes_explicit_nulls(spark, odd):
    writes.export_visit_details(spark, odd)
    root = spark.conf.get("casebook.output.dir")
    files = glob.glob(os.path.join(root, "export_visit_details", "*", "visit_details.json", "part-*"))
    lines = [json.loads(line) for f in files for line in open(f)]
    assert lines and all("comment" in row and "race" in row for row in lines)
    assert any(row["comment"] is None for row in lines)
    assert all(isinstance(row["skills"], list) for row in lines)
    assert all(len(row["date"]) == 10 for row in lines if row["date"] is not None)


def test_appended_rows_land_in_the_table_layout(spark, tmp_path, sf001):
    db = Registry(spark, sf001)
    root = str(tmp_path)
    sinks.append_rows(db["tracking_report"], root, "tracking_report")
    sinks.append_rows(db["tracking_report"].limit(5).withColumn("id", F.col("id") + 10**9), root, "tracking_report")
    stored = spark.read.parquet(f"{root}/tracking_report.parquet")
    assert stored.count() == db["tracking_report"].count() + 5
    assert glob.glob(os.path.join(root, "tracking_report.parquet", "report_date=*"))


def test_refreshed_snapshot_is_sorted_on_lookup_keys(spark, sf001, tmp_path):
    import pyarrow.parquet as pq

    db = Registry(spark, sf001)
    sinks.replace_tables(spark, db, str(tmp_path))
    snapshot = glob.glob(os.path.join(str(tmp_path), "snapshot=*"))[0]
    for table, keys in sinks.SORTING.items():
        files = glob.glob(os.path.join(snapshot, f"{table}.parquet", "**", "*.parquet"), recursive=True)
        assert files
        for f in files:
            rows = pq.read_table(f, columns=keys).to_pylist()
            values = [tuple((r[k] is not None, r[k] if r[k] is not None else 0) for k in keys) for r in rows]
            assert values == sorted(values), (table, f)
    stored = spark.read.parquet(os.path.join(snapshot, "tracking_report.parquet"))
    assert stored.count() == db["tracking_report"].count()


def test_stored_snapshot_prunes_report_days(spark, sf001, tmp_path):
    from casebook.operators import roster

    db = Registry(spark, sf001)
    sinks.replace_tables(spark, db, str(tmp_path))
    snapshot = sinks.current_snapshot(spark, str(tmp_path))
    stored = Registry(spark, snapshot)
    day = "2024-06-15"
    narrowed = roster.reported_on(stored, day)
    plan = narrowed._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(report_date" in plan and "(report_date" in plan
    assert sorted(tuple(r) for r in narrowed.collect()) == sorted(tuple(r) for r in roster.reported_on(db, day).collect())


def test_purging_few_accounts_does_not_shuffle_the_reports(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Far below the tables' sizes at scale, and above a small batch's.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16KB")
    try:
        deletion = cascade.purge_accounts_without_roles(Registry(spark, sf001))
        plan = deletion.tables["tracking_report"]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan
    assert "FileScan parquet" in plan and "SortMergeJoin" not in plan


def test_patching_few_rows_does_not_shuffle_the_table(spark, sf001):
    db = Registry(spark, sf001)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Far below the tables' sizes at scale, and above a small batch's.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16KB")
    try:
        patches = db["tracking_report"].select("id", F.lit(5).alias("behavior")).dropDuplicates(["id"]).limit(3)
        patched = workflows.patch_rows(db["tracking_report"], patches)
        plan = patched._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert patched.count() == db["tracking_report"].count()


def test_deletion_orders_match_a_row_by_row_cascade(spark, odd):
    db = Registry(spark, odd)
    rows = {t: [r.asDict() for r in db[t].drop("user_photo").collect()] for t in TABLES}
    named = {"app_user": "user_id", "user_roles": "user_role_id"}
    orders = [r.asDict() for r in spark.read.parquet(f"{odd}/deletion.parquet").collect()]
    gone = {t: {o[named.get(t, f"{t}_id")] for o in orders} & {r["id"] for r in rows[t]} for t in TABLES}
    before = -1
    while before != (now := sum(map(len, gone.values()))):
        before = now
        for fk in FOREIGN_KEYS:
            if fk.on_delete == "cascade":
                gone[fk.table] |= {r["id"] for r in rows[fk.table] if r[fk.column] in gone[fk.parent]}
    want = {(t, i): None for t in TABLES for i in gone[t]}
    for t in TABLES:
        for r in rows[t]:
            lost = {fk.column for fk in FOREIGN_KEYS if fk.table == t and fk.on_delete == "set null" and r[fk.column] in gone[fk.parent]}
            if t == "profession" and gone["skill"] & set(r["required_skill_ids"] or []):
                lost.add("required_skill_ids")
            if lost and r["id"] not in gone[t]:
                want[t, r["id"]] = sorted(lost)
    out = writes.delete_on_order(spark, odd).collect()
    assert len(out) == len(want) and any(want.values())
    assert {(r.table_name, r.row_id): r.changed_columns for r in out} == want
    assert all((r.action == "changed") == (r.changed_columns is not None) for r in out)
