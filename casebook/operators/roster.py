"""Agents' rosters: assigned visitors on Earth, report coverage, dossiers, caseloads.

Behaviour reports are the largest table and one assignment may hold a large share of
them, so report-side work is filtered on ``report_date`` first (pushed into the Parquet
scan) and reduced to distinct assignment ids before it meets ``agent_alien``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.columns import within
from casebook.schema import ON_EARTH


def _day(as_of: dt.date | str):
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def visitors_on_earth(db: Mapping[str, DataFrame]) -> DataFrame:
    """Visitor records ON EARTH with their account's name and photo."""
    records = db["alien_info"].filter(F.col("alien_status_id") == ON_EARTH).select(
        F.col("id").alias("alien_info_id"), "user_id", "departure_date"
    )
    accounts = db["app_user"].select(F.col("id").alias("user_id"), "username", "user_photo")
    return records.join(accounts, "user_id").drop("user_id")


def agent_roster(db: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct assigned (agent record, visitor) pairs whose visitor is ON EARTH.

    Assignment dates and agent liveness are ignored.  Pairs are made distinct before
    the visitor's columns are joined on.
    """
    pairs = db["agent_alien"].select("agent_info_id", "alien_info_id").distinct()
    return pairs.join(visitors_on_earth(db), "alien_info_id").select(
        "agent_info_id", "alien_info_id", "username", "user_photo", "departure_date"
    )


def reported_on(db: Mapping[str, DataFrame], as_of: dt.date | str) -> DataFrame:
    """Distinct (agent record, visitor) pairs with at least one report dated ``as_of``."""
    reports = db["tracking_report"].filter(F.col("report_date") == _day(as_of))
    assignments = reports.select(F.col("agent_alien_id").alias("id")).distinct()
    return (
        db["agent_alien"]
        .join(assignments, "id", "left_semi")
        .select("agent_info_id", "alien_info_id")
        .distinct()
    )


def roster_report_status(db: Mapping[str, DataFrame], as_of: dt.date | str) -> DataFrame:
    """The roster flagged with whether that same agent reported on the visitor that day.

    The distinct pairs are marked while they are still hash-partitioned by pair (as are
    the day's reported pairs), so the mark join adds no shuffle; the visitor's columns
    are joined on afterwards, as in ``agent_roster``.
    """
    marks = reported_on(db, as_of).withColumn("_seen", F.lit(True))
    pairs = db["agent_alien"].select("agent_info_id", "alien_info_id").distinct()
    marked = pairs.join(marks, ["agent_info_id", "alien_info_id"], "left")
    return marked.join(visitors_on_earth(db), "alien_info_id").select(
        "agent_info_id",
        "alien_info_id",
        "username",
        "user_photo",
        "departure_date",
        F.coalesce("_seen", F.lit(False)).alias("reported"),
    )


def alien_dossier(db: Mapping[str, DataFrame]) -> DataFrame:
    """Cover identity of every visitor ON EARTH with a complete identity and profession."""
    records = db["alien_info"].filter(
        (F.col("alien_status_id") == ON_EARTH)
        & F.col("first_name").isNotNull()
        & F.col("city").isNotNull()
        & F.col("country").isNotNull()
    )
    accounts = db["app_user"].select(F.col("id").alias("user_id"), "username", "user_photo")
    professions = db["profession"].select(F.col("id").alias("profession_id"), F.col("name").alias("profession_name"))
    return (
        records.join(accounts, "user_id")
        .join(professions, "profession_id")
        .select(
            F.col("id").alias("alien_info_id"),
            "username",
            "user_photo",
            "departure_date",
            "first_name",
            "second_name",
            "age",
            "city",
            "country",
            "profession_name",
        )
    )


def resolve_assignments(db: Mapping[str, DataFrame], as_of: dt.date | str) -> DataFrame:
    """Per assigned pair: its lowest assignment id, and the lowest one covering ``as_of``."""
    day = _day(as_of)
    return db["agent_alien"].groupBy("agent_info_id", "alien_info_id").agg(
        F.min("id").alias("agent_alien_id"),
        F.min(F.when(within(day, "start_date", "end_date"), F.col("id"))).alias("covering_id"),
    )


def agent_caseload(db: Mapping[str, DataFrame], as_of: dt.date | str) -> DataFrame:
    """Per agent record on a roster: roster size, visitors reported on ``as_of``, those
    missing, and distinct reports on any of its assignments over the 30 days to ``as_of``.

    Reports are read once, for the 30-day window (pruned at the scan); each assignment's
    window count and whether it was reported on ``as_of`` come from one aggregation.
    The roster is counted from semi-joins, without carrying account columns.
    """
    day = _day(as_of)
    recent = (
        db["tracking_report"]
        .filter((F.col("report_date") >= F.date_sub(day, 29)) & (F.col("report_date") <= day))
        .select("id", "agent_alien_id", "report_date")
        .dropDuplicates(["id"])
    )
    per_assignment = recent.groupBy("agent_alien_id").agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.col("report_date") == day).alias("_today")
    )
    assignments = db["agent_alien"].select(F.col("id").alias("agent_alien_id"), "agent_info_id", "alien_info_id")
    stats = (
        per_assignment.join(assignments, "agent_alien_id")
        .groupBy("agent_info_id", "alien_info_id")
        .agg(F.sum("_n").alias("_n"), F.max("_today").alias("_today"))
    )
    accounts = db["app_user"].select(F.col("id").alias("user_id"))
    on_earth = (
        db["alien_info"]
        .filter(F.col("alien_status_id") == ON_EARTH)
        .join(accounts, "user_id", "left_semi")
        .select(F.col("id").alias("alien_info_id"))
    )
    roster = (
        assignments.select("agent_info_id", "alien_info_id")
        .distinct()
        .join(on_earth, "alien_info_id", "left_semi")
        .withColumn("_on", F.lit(True))
    )
    # Both sides are keyed by pair, so the full join needs no further shuffle; reports on
    # pairs off the roster still count toward the agent's 30-day total.
    per_agent = (
        roster.join(stats, ["agent_info_id", "alien_info_id"], "full")
        .groupBy("agent_info_id")
        .agg(
            F.count("_on").alias("n_roster"),
            F.count(F.when(F.col("_on") & F.coalesce("_today", F.lit(False)), 1)).alias("n_reported"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_reports_30d"),
        )
        .filter(F.col("n_roster") > 0)
    )
    return per_agent.select(
        "agent_info_id",
        "n_roster",
        "n_reported",
        (F.col("n_roster") - F.col("n_reported")).alias("n_missing"),
        "n_reports_30d",
    )


def overstays(db: Mapping[str, DataFrame], as_of: dt.date | str) -> DataFrame:
    """Visitors ON EARTH past their departure date, days overdue and current watchers."""
    day = _day(as_of)
    late = db["alien_info"].filter((F.col("alien_status_id") == ON_EARTH) & (F.col("departure_date") < day))
    accounts = db["app_user"].select(F.col("id").alias("user_id"), "username")
    watchers = (
        db["agent_alien"]
        .filter(within(day, "start_date", "end_date"))
        .groupBy("alien_info_id")
        .agg(F.countDistinct("agent_info_id").alias("n_watchers"))
    )
    return (
        late.join(accounts, "user_id", "left")
        .join(watchers, late["id"] == watchers["alien_info_id"], "left")
        .select(
            late["id"].alias("alien_info_id"),
            "username",
            "departure_date",
            F.datediff(day, F.col("departure_date")).alias("days_over"),
            F.coalesce("n_watchers", F.lit(0)).cast("long").alias("n_watchers"),
        )
    )


def watcher_load(db: Mapping[str, DataFrame], as_of: dt.date | str) -> DataFrame:
    """Per agent record: assignments open on ``as_of``, the distinct visitors they cover,
    and how many of those are ON EARTH; agents with none show zeros.

    Distinct counts per agent aggregate partially on (agent, visitor) first, so an agent
    holding a great many assignments is not counted in one task.
    """
    day = _day(as_of)
    open_now = db["agent_alien"].filter(within(day, "start_date", "end_date")).select("agent_info_id", "alien_info_id")
    here = db["alien_info"].filter(F.col("alien_status_id") == ON_EARTH).select(
        F.col("id").alias("alien_info_id"), F.lit(True).alias("_here")
    )
    per_agent = (
        open_now.join(here, "alien_info_id", "left")
        .groupBy("agent_info_id")
        .agg(
            F.count(F.lit(1)).alias("_open"),
            F.countDistinct("alien_info_id").alias("_visitors"),
            F.countDistinct(F.when(F.col("_here"), F.col("alien_info_id"))).alias("_on_earth"),
        )
    )
    agents = db["agent_info"].select(F.col("id").alias("agent_info_id"), "is_alive")
    return agents.join(per_agent, "agent_info_id", "left").select(
        "agent_info_id",
        "is_alive",
        F.coalesce("_open", F.lit(0)).cast("long").alias("n_open_assignments"),
        F.coalesce("_visitors", F.lit(0)).cast("long").alias("n_visitors"),
        F.coalesce("_on_earth", F.lit(0)).cast("long").alias("n_on_earth"),
    )


def watch_gaps(db: Mapping[str, DataFrame], as_of: dt.date | str) -> DataFrame:
    """Runs of days, after a visitor's first watched day and up to ``as_of``, on which no
    assignment covers a visitor who is ON EARTH.

    Assignments are brought down to the latest end of each start day first, so a visitor
    with very many of them has at most one row a day in the window."""
    day = _day(as_of)
    here = db["alien_info"].filter(F.col("alien_status_id") == ON_EARTH).select(F.col("id").alias("alien_info_id"))
    last_day = F.least(F.coalesce("end_date", day), day)
    watches = (
        db["agent_alien"]
        .filter(F.col("start_date") <= last_day)
        .groupBy("alien_info_id", "start_date")
        .agg(F.max(last_day).alias("_end"))
        .join(here, "alien_info_id", "left_semi")
    )
    in_order = Window.partitionBy("alien_info_id").orderBy("start_date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gaps = watches.select(
        "alien_info_id",
        F.date_add(F.max("_end").over(so_far), 1).alias("gap_start"),
        F.coalesce(F.date_sub(F.lead("start_date").over(in_order), 1), day).alias("gap_end"),
    )
    return gaps.filter(F.col("gap_start") <= F.col("gap_end")).withColumn(
        "days", F.datediff("gap_end", "gap_start") + 1
    )
