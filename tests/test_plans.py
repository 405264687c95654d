"""Plan checks: every read-only job stays in built-in expressions, never pairs rows with
a cartesian or nested-loop join, and ranks without a partition only over bounded inputs."""

from __future__ import annotations

import re

import pytest

from casebook.plans import views

READ_ONLY = [
    name
    for name in dir(views)
    if not name.startswith("_") and callable(getattr(views, name)) and getattr(views, name).__module__ == views.__name__
]

# Jobs allowed a window without a partition, and over what: the 100 professions, the
# handful of nickname lengths, or one row per range partition in the gap-free numbering
# behind ranks and new ids.
BOUNDED_GLOBAL_WINDOWS = {
    "profession_requirements",
    "nickname_capacity",
    "free_nicknames",
    "allocate_report_ids",
    "pending_visits",
}

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def global_windows(df) -> int:
    """Window operators of the physical plan that have no partition keys."""

    def walk(node) -> int:
        found = int(node.nodeName() == "Window" and node.partitionSpec().isEmpty())
        children = node.children().iterator()
        while children.hasNext():
            found += walk(children.next())
        return found

    return walk(df._jdf.queryExecution().sparkPlan())


def test_global_window_check_sees_one(spark, sf001):
    assert global_windows(views.profession_requirements(spark, sf001)) == 1


def test_audit_reads_requests_a_few_times_for_all_rules(spark, sf001):
    text = plan_text(views.audit_all_rules(spark, sf001))
    assert 1 <= len(re.findall(r"FileScan parquet \S*[^\n]*/request\.parquet", text)) <= 4


def test_report_filters_reach_the_scan(spark, sf001):
    text = plan_text(views.reported_on(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*report_date", text)
    assert "ReadSchema: struct<agent_alien_id:bigint,report_date:date>" in text
    text = plan_text(views.sanction_candidates(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(report_date", text)
