"""Narrowing a view by one key, a list or a key table gives the matching rows, and one
key reaches the scan as a pushed filter."""

from __future__ import annotations

from casebook.operators.narrow import narrow
from casebook.plans import views
from compare import bag


def test_narrowing_matches_filtering(spark, sf001):
    roster = views.roster_report_status(spark, sf001)
    agents = sorted({r.agent_info_id for r in roster.select("agent_info_id").collect()})
    one, some = agents[0], agents[:3]
    full = roster.collect()
    assert bag(narrow(roster, one, "agent_info_id").collect()) == bag(r for r in full if r.agent_info_id == one)
    assert bag(narrow(roster, some, "agent_info_id").collect()) == bag(r for r in full if r.agent_info_id in some)
    keys = spark.createDataFrame([(k,) for k in some + some], "agent_info_id bigint")
    assert bag(narrow(roster, keys, "agent_info_id").collect()) == bag(r for r in full if r.agent_info_id in some)


def test_one_key_is_pushed_into_the_scan(spark, sf001):
    narrowed = narrow(views.agent_roster(spark, sf001), 5, "agent_info_id")
    plan = narrowed._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(agent_info_id), EqualTo(agent_info_id,5)" in plan
