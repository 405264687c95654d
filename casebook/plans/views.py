"""Read-only jobs: each takes a session and a snapshot folder and returns its result.

Every job reads the whole snapshot; the run date defaults to ``AS_OF`` so that results
are repeatable, and can be passed explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from casebook.operators import accounts, keys, matching, reports, requests, roster, rules, skills, timeline
from casebook.sources.registry import Registry, load_registry, registry_summary

# Run date used when none is given, so reports over the snapshot are repeatable.
AS_OF = dt.date(2024, 6, 15)


def _db(spark: SparkSession, path: str) -> Registry:
    return Registry(spark, path)


def load_registry_summary(spark: SparkSession, path: str) -> DataFrame:
    """Rows, distinct ids and rows with a null reference per table; fails on a schema mismatch."""
    return registry_summary(load_registry(spark, path))


def roles_of_users(spark: SparkSession, path: str) -> DataFrame:
    return accounts.roles_of_users(_db(spark, path))


def users_with_role(spark: SparkSession, path: str) -> DataFrame:
    return accounts.users_with_role(_db(spark, path))


def alien_accounts(spark: SparkSession, path: str) -> DataFrame:
    return accounts.alien_accounts(_db(spark, path))


def agent_accounts(spark: SparkSession, path: str) -> DataFrame:
    return accounts.agent_accounts(_db(spark, path))


def user_warnings(spark: SparkSession, path: str) -> DataFrame:
    return accounts.user_warnings(_db(spark, path))


def agent_roster(spark: SparkSession, path: str) -> DataFrame:
    return roster.agent_roster(_db(spark, path))


def reported_on(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    return roster.reported_on(_db(spark, path), as_of)


def roster_report_status(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    return roster.roster_report_status(_db(spark, path), as_of)


def alien_dossier(spark: SparkSession, path: str) -> DataFrame:
    return roster.alien_dossier(_db(spark, path))


def resolve_assignments(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    return roster.resolve_assignments(_db(spark, path), as_of)


def agent_caseload(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    return roster.agent_caseload(_db(spark, path), as_of)


def overstays(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    return roster.overstays(_db(spark, path), as_of)


def pending_visits(spark: SparkSession, path: str) -> DataFrame:
    return requests.pending_visits(_db(spark, path))


def visit_details(spark: SparkSession, path: str) -> DataFrame:
    return requests.visit_details(_db(spark, path))


def pending_forms(spark: SparkSession, path: str) -> DataFrame:
    return requests.pending_forms(_db(spark, path))


def agent_work_queue(spark: SparkSession, path: str, type_id: int | None = None) -> DataFrame:
    return requests.agent_work_queue(_db(spark, path), type_id)


def form_skills(spark: SparkSession, path: str) -> DataFrame:
    return skills.form_skills(_db(spark, path))


def user_skills(spark: SparkSession, path: str) -> DataFrame:
    return skills.user_skills(_db(spark, path))


def profession_requirements(spark: SparkSession, path: str) -> DataFrame:
    return matching.profession_requirements(_db(spark, path))


def professions_for_skills(spark: SparkSession, path: str) -> DataFrame:
    return matching.professions_for_skills(_db(spark, path))


def professions_for_users(spark: SparkSession, path: str) -> DataFrame:
    return matching.professions_for_users(_db(spark, path))


def profession_demand(spark: SparkSession, path: str) -> DataFrame:
    return matching.profession_demand(_db(spark, path))


def nickname_capacity(spark: SparkSession, path: str) -> DataFrame:
    return keys.nickname_capacity(_db(spark, path)["agent_info"])


def free_nicknames(spark: SparkSession, path: str, n: int = 1000) -> DataFrame:
    return keys.free_nicknames(_db(spark, path)["agent_info"], n)


def allocate_report_ids(spark: SparkSession, path: str, high_water: int | None = None) -> DataFrame:
    """New ids for every distinct report above the largest report id, in filing order."""
    return keys.report_ids(_db(spark, path), high_water)


def monthly_behaviour(spark: SparkSession, path: str) -> DataFrame:
    return reports.monthly_behaviour(_db(spark, path))


def approx_daily_reported_visitors(spark: SparkSession, path: str) -> DataFrame:
    return reports.approx_daily_reported_visitors(_db(spark, path))


def late_report_lag(spark: SparkSession, path: str, grace_days: int = 2) -> DataFrame:
    return reports.late_report_lag(_db(spark, path), grace_days)


def visitor_case_summary(spark: SparkSession, path: str) -> DataFrame:
    return reports.visitor_case_summary(_db(spark, path))


def audit_all_rules(spark: SparkSession, path: str) -> DataFrame:
    return rules.audit_all_rules(_db(spark, path))


def _rule(name: str):
    def job(spark: SparkSession, path: str) -> DataFrame:
        return rules.RULES[name](_db(spark, path))

    job.__name__ = name
    job.__doc__ = f"Violations of {name} over the whole snapshot."
    return job


check_not_null = _rule("check_not_null")
check_length = _rule("check_length")
check_range = _rule("check_range")
check_unique = _rule("check_unique")
check_foreign_keys = _rule("check_foreign_keys")
check_request_roles = _rule("check_request_roles")
check_agent_role = _rule("check_agent_role")
check_alien_role = _rule("check_alien_role")
check_assignment_dates = _rule("check_assignment_dates")
check_report_period = _rule("check_report_period")
check_one_pending_visit = _rule("check_one_pending_visit")
check_living_nicknames = _rule("check_living_nicknames")
check_watcher_alive = _rule("check_watcher_alive")
check_parties_alive = _rule("check_parties_alive")
check_type_against_status = _rule("check_type_against_status")
check_form_owner = _rule("check_form_owner")


def missed_report_days(spark: SparkSession, path: str, as_of: dt.date = AS_OF, days: int = 30) -> DataFrame:
    """Days without a report over the 30 days to the run date, per watching assignment."""
    return reports.missed_report_days(_db(spark, path), as_of, days)


def behaviour_trend(spark: SparkSession, path: str) -> DataFrame:
    """Month-over-month change of each visitor's mean behaviour score."""
    return reports.behaviour_trend(_db(spark, path))


def sanction_candidates(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Visitors on Earth behaving badly of late with no sanction pending."""
    return reports.sanction_candidates(_db(spark, path), as_of)


def request_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Requests filed per type and month, by outcome."""
    return requests.request_outcomes(_db(spark, path))


def watcher_load(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Open assignments and watched visitors per agent record on the run date."""
    return roster.watcher_load(_db(spark, path), as_of)


def watch_gaps(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Periods in which a visitor on Earth was left without any watcher."""
    return roster.watch_gaps(_db(spark, path), as_of)


def compare_agent_scoring(spark: SparkSession, path: str) -> DataFrame:
    """Agents' mean scores beside those of colleagues on the same visitors and months."""
    return reports.compare_agent_scoring(_db(spark, path))


def case_timeline(spark: SparkSession, path: str) -> DataFrame:
    return timeline.case_timeline(_db(spark, path))
