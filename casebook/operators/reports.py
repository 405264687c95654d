"""Analytics over behaviour reports.

Reports are de-duplicated by id (re-delivered copies are exact), then aggregated per
assignment *before* meeting ``agent_alien``: the join then sees one row per
(assignment, group) instead of every report, so an assignment holding a large share of
all reports never becomes one oversized join partition.  Partial aggregation runs on the
map side of every shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casebook.functions.columns import first_of_month
from casebook.schema import APPROVED, DEPORTATION, PENDING, REJECTED, WARNING


def distinct_reports(db: Mapping[str, DataFrame], *columns: str, where: Column | None = None) -> DataFrame:
    """Each report once (copies share their id), keeping ``columns``.

    ``where`` is tested before copies are dropped, so it reaches the scan; copies are
    exact, so that changes no result."""
    cols = ["id", *[c for c in columns if c != "id"]]
    reports = db["tracking_report"] if where is None else db["tracking_report"].filter(where)
    return reports.select(*cols).dropDuplicates(["id"])


def assignments(db: Mapping[str, DataFrame]) -> DataFrame:
    return db["agent_alien"].select(F.col("id").alias("agent_alien_id"), "agent_info_id", "alien_info_id")


def monthly_behaviour(db: Mapping[str, DataFrame]) -> DataFrame:
    """Per visitor and month: valid reports, distinct agents, mean and extreme scores."""
    reports = distinct_reports(
        db, "agent_alien_id", "report_date", "behavior", where=F.col("behavior").between(0, 10)
    )
    per_assignment = reports.groupBy("agent_alien_id", first_of_month("report_date").alias("month")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("behavior").alias("_sum"),
        F.min("behavior").alias("_min"),
        F.max("behavior").alias("_max"),
    )
    return (
        per_assignment.join(assignments(db), "agent_alien_id")
        .groupBy("alien_info_id", "month")
        .agg(
            F.sum("_n").cast("long").alias("n_reports"),
            F.countDistinct("agent_info_id").alias("n_agents"),
            (F.sum("_sum") / F.sum("_n")).cast("double").alias("avg_behavior"),
            F.min("_min").alias("min_behavior"),
            F.max("_max").alias("max_behavior"),
        )
    )


def approx_daily_reported_visitors(db: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """Per day: an estimate of distinct visitors reported on (HyperLogLog++, capped by the
    report count) and the exact number of distinct reports, over reports with an
    existing assignment.  Reports are counted per day and assignment before they meet the
    assignments, so one read of the reports gives both figures."""
    reports = distinct_reports(db, "agent_alien_id", "report_date")
    counted = reports.groupBy(F.col("report_date").alias("day"), "agent_alien_id").agg(F.count(F.lit(1)).alias("_n"))
    per_day = (
        counted.join(assignments(db).dropDuplicates(["agent_alien_id"]), "agent_alien_id")
        .groupBy("day")
        .agg(F.approx_count_distinct("alien_info_id", rsd).alias("_estimate"), F.sum("_n").alias("n_reports"))
    )
    return per_day.select(
        "day",
        F.least(F.col("_estimate"), F.col("n_reports")).cast("double").alias("n_visitors"),
        "n_reports",
    )


def late_report_lag(db: Mapping[str, DataFrame], grace_days: int = 2) -> DataFrame:
    """Per agent record and month of the report date: reports, late ones, longest delay."""
    reports = distinct_reports(db, "agent_alien_id", "report_date", "filed_at").withColumn(
        "_delay", F.datediff(F.to_date("filed_at"), F.col("report_date"))
    )
    per_assignment = reports.groupBy("agent_alien_id", first_of_month("report_date").alias("month")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("_delay") > grace_days, 1)).alias("_late"),
        F.max("_delay").alias("_max"),
    )
    return (
        per_assignment.join(assignments(db), "agent_alien_id")
        .groupBy("agent_info_id", "month")
        .agg(
            F.sum("_n").cast("long").alias("n_reports"),
            F.sum("_late").cast("long").alias("n_late"),
            F.max("_max").cast("int").alias("max_delay_days"),
        )
    )


def visitor_case_summary(db: Mapping[str, DataFrame]) -> DataFrame:
    """One line per visitor record: warnings, sanctions by status, watchers, reports."""
    records = db["alien_info"].select(F.col("id").alias("alien_info_id"), "user_id")
    warnings = db["warning"].groupBy(F.col("alien_id").alias("alien_info_id")).agg(
        F.count(F.lit(1)).alias("n_warnings")
    )
    owners = db["alien_form"].select(F.col("id").alias("alien_form_id"), "user_id")
    sanctions = (
        db["request"]
        .filter(F.col("type_id").between(WARNING, DEPORTATION))
        .join(owners, "alien_form_id")
        .groupBy("user_id")
        .agg(
            F.count(F.when(F.col("status_id") == PENDING, 1)).alias("n_sanctions_pending"),
            F.count(F.when(F.col("status_id") == APPROVED, 1)).alias("n_sanctions_approved"),
            F.count(F.when(F.col("status_id") == REJECTED, 1)).alias("n_sanctions_rejected"),
        )
    )
    per_assignment = (
        distinct_reports(db, "agent_alien_id", "report_date")
        .groupBy("agent_alien_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.max("report_date").alias("_last"))
    )
    watch = (
        assignments(db)
        .join(per_assignment, "agent_alien_id", "left")
        .groupBy("alien_info_id")
        .agg(
            F.countDistinct("agent_info_id").alias("n_agents"),
            F.sum("_n").alias("n_reports"),
            F.max("_last").alias("last_report_date"),
        )
    )
    zero = F.lit(0).cast("long")
    return (
        records.join(warnings, "alien_info_id", "left")
        .join(sanctions, "user_id", "left")
        .join(watch, "alien_info_id", "left")
        .select(
            "alien_info_id",
            F.coalesce("n_warnings", zero).cast("long").alias("n_warnings"),
            F.coalesce("n_sanctions_pending", zero).cast("long").alias("n_sanctions_pending"),
            F.coalesce("n_sanctions_approved", zero).cast("long").alias("n_sanctions_approved"),
            F.coalesce("n_sanctions_rejected", zero).cast("long").alias("n_sanctions_rejected"),
            F.coalesce("n_agents", zero).cast("long").alias("n_agents"),
            F.coalesce("n_reports", zero).cast("long").alias("n_reports"),
            "last_report_date",
        )
    )


def missed_report_days(db: Mapping[str, DataFrame], as_of: dt.date | str, days: int = 30) -> DataFrame:
    """Per assignment watching a visitor ON EARTH: the days of the ``days`` days up to
    ``as_of`` that lie in the assignment's period, how many of them have at least one
    report on it, how many have none, and its latest report date in the window.

    Each assignment is expanded only over its overlap with the window, so the expansion
    is bounded by ``days`` per assignment; reports are first reduced to distinct
    (assignment, day) pairs inside the window, pruned at the scan by ``report_date``.
    """
    from casebook.schema import ON_EARTH

    day = F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))
    first = F.date_sub(day, days - 1)
    on_earth = db["alien_info"].filter(F.col("alien_status_id") == ON_EARTH).select(F.col("id").alias("alien_info_id"))
    periods = (
        db["agent_alien"]
        .join(on_earth, "alien_info_id", "left_semi")
        .select(
            F.col("id").alias("agent_alien_id"),
            "agent_info_id",
            "alien_info_id",
            F.greatest("start_date", first).alias("_from"),
            F.least(F.coalesce("end_date", day), day).alias("_to"),
        )
        .filter(F.col("_from") <= F.col("_to"))
    )
    expected = periods.select(
        "agent_alien_id", F.explode(F.sequence("_from", "_to")).alias("report_date")
    )
    reported = (
        db["tracking_report"]
        .filter(F.col("report_date").between(first, day))
        .select("agent_alien_id", "report_date")
        .distinct()
    )
    covered = expected.join(reported, ["agent_alien_id", "report_date"], "left_semi")
    per_assignment = covered.groupBy("agent_alien_id").agg(
        F.count(F.lit(1)).alias("n_reported"), F.max("report_date").alias("last_report_date")
    )
    return periods.join(per_assignment, "agent_alien_id", "left").select(
        "agent_alien_id",
        "agent_info_id",
        "alien_info_id",
        (F.datediff("_to", "_from") + 1).cast("long").alias("n_expected"),
        F.coalesce("n_reported", F.lit(0)).cast("long").alias("n_reported"),
        (F.datediff("_to", "_from") + 1 - F.coalesce("n_reported", F.lit(0))).cast("long").alias("n_missing"),
        "last_report_date",
    )


def behaviour_trend(db: Mapping[str, DataFrame], drop: float = 2.0) -> DataFrame:
    """Per visitor and month with valid reports: the month's mean score, the previous
    reported month's mean, the change, and whether the mean fell by ``drop`` or more.

    The lag runs in a window per visitor over its months (at most one row per month),
    so no window grows with the number of reports.
    """
    monthly = monthly_behaviour(db).select("alien_info_id", "month", "avg_behavior")
    order = Window.partitionBy("alien_info_id").orderBy("month")
    with_prev = monthly.withColumn("prev_avg_behavior", F.lag("avg_behavior").over(order))
    change = F.col("avg_behavior") - F.col("prev_avg_behavior")
    return with_prev.select(
        "alien_info_id",
        "month",
        "avg_behavior",
        "prev_avg_behavior",
        change.alias("change"),
        F.coalesce(change <= F.lit(-drop), F.lit(False)).alias("deteriorated"),
    )


def sanction_candidates(
    db: Mapping[str, DataFrame], as_of: dt.date | str, days: int = 30, threshold: float = 3.0
) -> DataFrame:
    """Visitors ON EARTH whose valid reports over the ``days`` days to ``as_of`` average
    below ``threshold``, with no sanction request pending against them.

    Reports are aggregated per assignment first (partial aggregation), so a visitor with
    a great many reports meets the assignment table as one row per assignment.
    """
    from casebook.schema import ON_EARTH

    day = F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))
    valid = F.col("report_date").between(F.date_sub(day, days - 1), day) & F.col("behavior").between(0, 10)
    recent = (
        distinct_reports(db, "agent_alien_id", "behavior", where=valid)
        .groupBy("agent_alien_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("behavior").alias("_sum"))
    )
    per_visitor = (
        recent.join(assignments(db), "agent_alien_id")
        .groupBy("alien_info_id")
        .agg(F.sum("_n").cast("long").alias("n_reports"), (F.sum("_sum") / F.sum("_n")).cast("double").alias("avg_behavior"))
    )
    visitors = db["alien_info"].filter(F.col("alien_status_id") == ON_EARTH).select(
        F.col("id").alias("alien_info_id"), "user_id"
    )
    pending = (
        db["request"]
        .filter(F.col("type_id").between(WARNING, DEPORTATION) & (F.col("status_id") == PENDING))
        .join(db["alien_form"].select(F.col("id").alias("alien_form_id"), "user_id"), "alien_form_id")
        .select("user_id")
        .distinct()
    )
    return (
        per_visitor.filter(F.col("avg_behavior") < F.lit(threshold))
        .join(visitors, "alien_info_id")
        .join(pending, "user_id", "left_anti")
        .select("alien_info_id", "user_id", "n_reports", "avg_behavior")
    )


def compare_agent_scoring(db: Mapping[str, DataFrame]) -> DataFrame:
    """Each agent's mean behaviour score beside that of colleagues who reported on the same
    visitors in the same months; reports that no colleague's report stands beside are left out.

    Scores are summed per agent, visitor and month, and what is left of the visitor's month
    without an agent's own sum is the peers' share: no pairs of reports are formed."""
    per_assignment = (
        distinct_reports(db, "agent_alien_id", "report_date", "behavior", where=F.col("behavior").between(0, 10))
        .filter(F.col("report_date").isNotNull())
        .groupBy("agent_alien_id", first_of_month("report_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("behavior").alias("_sum"))
    )
    known = assignments(db).filter(F.col("agent_info_id").isNotNull() & F.col("alien_info_id").isNotNull())
    per_agent = (
        per_assignment.join(known, "agent_alien_id")
        .groupBy("alien_info_id", "month", "agent_info_id")
        .agg(F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"))
    )
    same = Window.partitionBy("alien_info_id", "month")
    beside = per_agent.withColumns(
        {"_peer_n": F.sum("_n").over(same) - F.col("_n"), "_peer_sum": F.sum("_sum").over(same) - F.col("_sum")}
    ).filter("_peer_n > 0")
    reports = F.sum("_n")
    return beside.groupBy("agent_info_id").agg(
        reports.alias("n_reports"),
        (F.sum("_sum") / reports).alias("avg_score"),
        (F.sum(F.col("_n") * F.col("_peer_sum") / F.col("_peer_n")) / reports).alias("avg_peer_score"),
    )
