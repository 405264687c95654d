"""Inserting rows as the application does: with new ids, defaults and every rule enforced.

Only the new rows are judged, against what is stored: a rule looks at the submitted rows in
place of their table, so stored faults are neither found again nor in the way.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.operators.keys import high_water_mark, positions
from casebook.operators.rules import RULES, failing_rows
from casebook.operators.workflows import Db, Outcome, apply_defaults, conform
from casebook.schema import PENDING, UNIQUE, VISIT

#: The rules that follow an insert of watches, reports and requests, in the order of their reasons.
CASE_RULES = (
    "check_foreign_keys",
    "check_range",
    "check_assignment_dates",
    "check_watcher_alive",
    "check_report_period",
    "check_request_roles",
    "check_parties_alive",
    "check_type_against_status",
    "check_form_owner",
)


def single_rules(table: str) -> list[tuple[str, str, tuple[str, ...]]]:
    """Rules that allow one row for each key, among the rows that a condition holds for."""
    rules = [("check_unique", "true", key) for key in UNIQUE.get(table, ())]
    if table == "agent_info":
        rules.append(("check_living_nicknames", "is_alive", ("nickname",)))
    if table == "request":
        rules.append(("check_one_pending_visit", f"type_id = {VISIT} AND status_id = {PENDING}", ("creator_id",)))
    return rules


def taken(rows: DataFrame, kept: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Ids of ``rows`` whose key a stored row has, or a new row with a lower id."""
    keyed = rows.select("id", *key).dropna()
    first = keyed.groupBy(*key).agg(F.min("id").alias("id"))
    free = first.join(kept.select(*key), list(key), "left_anti").select("id")
    return keyed.join(free, "id", "left_anti").select("id")


def judge_new_rows(db: Db, table: str, rows: DataFrame, rules: Sequence[str] = tuple(RULES)) -> DataFrame:
    """``rows`` (with a provisional ``id``) and the first of ``rules`` that each breaks as ``reason``."""
    broken = failing_rows({**db, table: rows}, table, rules)
    found = rows.filter("false").select("id", F.lit("").alias("rule")) if broken is None else broken.select(F.col("row_id").alias("id"), "rule")
    for rule, condition, key in single_rules(table):
        if rule in rules:
            second = taken(rows.filter(condition), db[table].filter(condition), key)
            found = found.union(second.withColumn("rule", F.lit(rule)))
    order = F.array_position(F.array(*map(F.lit, rules)), F.col("rule"))
    first = found.groupBy("id").agg(F.min_by("rule", order).alias("reason"))
    return rows.join(first, "id", "left")


def insert_rows(
    db: Db,
    table: str,
    submitted: DataFrame,
    as_of: dt.date | str,
    rules: Sequence[str] = tuple(RULES),
) -> Outcome:
    """Insert rows into any table of the registry.

    ``submitted`` has ``source_id``, which is unique and orders the rows, and any of the table's
    columns but its id; omitted ones get their defaults.  A row that breaks a rule is refused and
    keeps the first one's name as its reason; the others get ids above those in use.  Results
    are ``source_id``, ``id`` and ``reason``; rejects are the refused rows as they would stand.
    """
    rows = apply_defaults(table, submitted.withColumn("id", F.col("source_id")), as_of)
    return number_judged(db, table, judge_new_rows(db, table, rows, rules))


def number_judged(db: Db, table: str, judged: DataFrame, shown: Sequence[str] = ()) -> Outcome:
    """The outcome of inserting rows that have their ``reason`` already, by provisional ``id``.

    Results also have the columns ``shown`` of accepted rows.  Accepted rows come first in the order that numbers them; all that is returned is read from it.
    """
    placed = positions(judged.withColumn("_refused", F.col("reason").isNotNull()), ["_refused", "id"], "_position")
    new_id = F.when(~F.col("_refused"), F.col("_position") + F.lit(high_water_mark(db[table])))
    seen = [F.when(~F.col("_refused"), F.col(c)).alias(c) for c in shown]
    results = placed.select(F.col("id").alias("source_id"), new_id.alias("id"), "reason", *seen)
    rows = placed.filter("NOT _refused").withColumn("id", new_id)
    return Outcome(results, appends={table: conform(rows, table)}, rejects=placed.filter("_refused").select(*judged.columns))


def insert_cases(
    db: Db, watches: DataFrame, reports: DataFrame, requests: DataFrame, as_of: dt.date | str
) -> dict[str, Outcome]:
    """Insert new watch assignments, the reports on them and new requests, by table.

    A report's ``agent_alien_id`` is the ``source_id`` of its new assignment; it is stored with
    the id that the assignment gets, which its result shows, and refused if the assignment is
    missing or refused.
    """
    watched = insert_rows(db, "agent_alien", watches, as_of, CASE_RULES)
    ids = watched.results.filter("reason IS NULL").select(F.col("source_id").alias("_watch"), F.col("id").alias("_new"))
    new = apply_defaults("agent_alien", watches.withColumn("id", F.col("source_id")), as_of)
    accepted = {**db, "agent_alien": new.join(ids, F.col("id") == F.col("_watch"), "left_semi")}
    rows = apply_defaults("tracking_report", reports.withColumn("id", F.col("source_id")), as_of)
    judged = judge_new_rows(accepted, "tracking_report", rows, CASE_RULES)
    moved = judged.join(ids, F.col("agent_alien_id") == F.col("_watch"), "left").withColumn("agent_alien_id", F.col("_new"))
    reported = number_judged(db, "tracking_report", moved.drop("_watch", "_new"), ["agent_alien_id"])
    return {
        "agent_alien": watched,
        "tracking_report": reported,
        "request": insert_rows(db, "request", requests, as_of, CASE_RULES),
    }
