"""Inserting rows into any table: defaults, ids, unique keys and reasons."""

from __future__ import annotations

import datetime as dt

import pytest

from casebook.operators.insertion import insert_cases, insert_rows
from casebook.operators.rules import audit_all_rules
from casebook.operators.workflows import apply_outcome, conform, file_reports
from casebook.schema import SCHEMAS, TABLES
from casebook.sources.registry import Registry

DAY = dt.date(2024, 6, 15)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_accounts_and_grants_with_taken_keys(spark):
    """Made-up accounts: one name is stored, one comes twice, one lacks its hash."""
    db = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    db["app_user"] = spark.createDataFrame([(7, "ann", "h", None)], SCHEMAS["app_user"])
    new = [(1, "ann", "h"), (2, "bo", "h"), (3, "bo", "h"), (4, "cy", None), (5, "x" * 65, None), (6, "di", "h")]
    outcome = insert_rows(db, "app_user", spark.createDataFrame(new, "source_id long, username string, passw_hash string"), DAY)
    assert rows(outcome.results) == sorted(
        [
            (1, None, "check_unique"),
            (2, 8, None),
            (3, None, "check_unique"),
            (4, None, "check_not_null"),
            (5, None, "check_not_null"),
            (6, 9, None),
        ],
        key=repr,
    )
    assert rows(outcome.appends["app_user"]) == [(8, "bo", "h", None), (9, "di", "h", None)]
    grants = spark.createDataFrame([(1, 7, 1), (2, 7, 9), (3, 8, 1), (4, 7, 1)], "source_id long, user_id long, role_id long")
    found = insert_rows(db, "user_roles", grants, DAY).results
    assert rows(found) == [(1, 1, None), (2, None, "check_foreign_keys"), (3, None, "check_foreign_keys"), (4, None, "check_unique")]


@pytest.mark.parametrize("table", TABLES)
def test_stored_rows_break_no_new_rules(spark, sf001, table):
    """What is inserted into any table adds no violation of a row that the audit would find."""
    db = Registry(spark, sf001)
    some = db[table].filter("id % 7 = 0").dropDuplicates(["id"]).withColumnRenamed("id", "source_id")
    outcome = insert_rows(db, table, some, DAY)
    n = some.count()
    assert outcome.results.count() == n == outcome.appends[table].count() + outcome.rejects.count()
    added = outcome.appends[table].select("id")
    faults = audit_all_rules(apply_outcome(db, outcome)).filter(f"table_name = '{table}'")
    assert faults.join(added, faults.row_id == added.id, "left_semi").count() == 0


def registry_with_watches(spark, watches):
    """A registry of one living agent and two visitors, made up for the tests."""
    db = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    db["agent_info"] = spark.sql("SELECT 1L AS id, 1L AS user_id, 'A' AS nickname, true AS is_alive")
    db["alien_info"] = spark.sql("SELECT id, id AS user_id FROM VALUES (1L), (2L) AS t(id)")
    db["agent_alien"] = spark.createDataFrame(watches, "id long, agent_info_id long, alien_info_id long, start_date date, end_date date")
    db["tracking_report"] = spark.sql("SELECT 40L AS id")
    return {name: conform(table, name) for name, table in db.items()}


def test_a_filing_delivered_twice_is_filed_once(spark):
    """On the first of its pair's watches that covers the day; refused filings get no id."""
    day = lambda n: dt.date(2024, 6, n)
    db = registry_with_watches(spark, [(9, 1, 1, day(1), None), (7, 1, 1, day(5), day(6)), (8, 1, 1, day(5), None)])
    filings = [
        (1, 1, 1, day(4), 3, "calm"),
        (2, 1, 2, day(4), 3, "unwatched"),
        (3, 1, 1, day(5), 4, "loud"),
        (3, 1, 1, day(5), 4, "loud"),
        (4, 1, 1, day(7), 11, "out of range"),
        (5, 1, 1, day(7), 5, None),
    ]
    columns = "cmd_id long, agent_info_id long, alien_info_id long, report_date date, behavior int, description string"
    outcome = file_reports(db, spark.createDataFrame(filings, columns), DAY)
    found = outcome.results.select("cmd_id", "reason", "agent_alien_id", "report_id")
    assert rows(found) == [
        (1, None, 9, 41),
        (2, "no assignment", None, None),
        (3, None, 7, 42),
        (4, "score out of range", 8, None),
        (5, None, 8, 43),
    ]
    stored = outcome.appends["tracking_report"].select("id", "agent_alien_id", "report_date", "description")
    assert rows(stored) == [(41, 9, day(4), "calm"), (42, 7, day(5), "loud"), (43, 8, day(7), None)]
    assert rows(outcome.rejects.select("cmd_id", "description")) == [(2, "unwatched"), (4, "out of range")]


def test_results_show_the_new_watch_of_accepted_reports(spark):
    db = registry_with_watches(spark, [(5, 1, 1, DAY, None)])
    watches = spark.createDataFrame([(1, 1, 2, DAY), (2, 3, 2, DAY)], "source_id long, agent_info_id long, alien_info_id long, start_date date")
    reports = spark.createDataFrame(
        [(1, 2, DAY, 1), (2, 1, DAY, 11), (3, 1, DAY, 1)], "source_id long, agent_alien_id long, report_date date, behavior int"
    )
    requests = spark.createDataFrame([], "source_id long, type_id long")
    results = insert_cases(db, watches, reports, requests, DAY)["tracking_report"].results
    assert rows(results.select("source_id", "id", "reason", "agent_alien_id")) == [
        (1, None, "check_foreign_keys", None),
        (2, None, "check_range", None),
        (3, 41, None, 6),
    ]
