"""Visitors' case files: all that happened to each visitor, as one numbered history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.functions.columns import code_name
from casebook.operators.keys import positions_within
from casebook.operators.workflows import Db
from casebook.schema import REQUEST_TYPES

#: Kinds of events, in the order in which they stand within a day.
KINDS = ["request", "warning", "watch start", "watch end", "report"]


def case_events(db: Db) -> DataFrame:
    """Every dated event of a stored visitor record: alien_info_id, day, kind (its place in
    ``KINDS``), source_id and detail.

    A request belongs to all records of the account that owns its form.  Copies of a report
    are one event; nothing else is validated.
    """
    records = db["alien_info"].select(F.col("id").alias("alien_info_id"), "user_id")

    def events(rows: DataFrame, kind: str, day: Column, detail: Column, source: str = "id") -> DataFrame:
        chosen = rows.select("alien_info_id", day.alias("day"), F.lit(KINDS.index(kind)).alias("kind"), F.col(source).alias("source_id"), detail.alias("detail"))
        return chosen.filter(F.col("day").isNotNull())

    owners = db["alien_form"].select(F.col("id").alias("alien_form_id"), "user_id").join(records, "user_id")
    requests = db["request"].filter(F.col("create_date").isNotNull()).join(owners, "alien_form_id")
    known = records.select("alien_info_id")
    warnings = db["warning"].withColumnRenamed("alien_id", "alien_info_id").join(known, "alien_info_id", "left_semi")
    nicknames = db["agent_info"].select(F.col("id").alias("agent_info_id"), "nickname")
    watches = db["agent_alien"].join(known, "alien_info_id", "left_semi")
    named = watches.join(nicknames, "agent_info_id", "left")
    # Copies go first: ids are spread evenly, while one assignment may have most of the reports.
    reports = (
        db["tracking_report"].select("id", "agent_alien_id", "report_date", "description").dropDuplicates(["id"])
        .join(watches.select(F.col("id").alias("agent_alien_id"), "alien_info_id"), "agent_alien_id")
    )
    parts = [
        events(requests, "request", F.to_date("create_date"), code_name("type_id", REQUEST_TYPES)),
        events(warnings, "warning", F.col("warning_date"), F.col("name")),
        events(named, "watch start", F.col("start_date"), F.col("nickname")),
        events(named, "watch end", F.col("end_date"), F.col("nickname")),
        events(reports, "report", F.col("report_date"), F.col("description")),
    ]
    return reduce(DataFrame.unionByName, parts)


def case_timeline(db: Db) -> DataFrame:
    """Each visitor record's events, numbered from 1 by day, then kind, then id."""
    numbered = positions_within(case_events(db), "alien_info_id", ["day", "kind", "source_id"], "seq")
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1)
    return numbered.select("alien_info_id", "seq", "day", kind.alias("kind"), "source_id", "detail")
