"""Assigning watchers: who gets one, and that the work is even."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from casebook.operators import watching
from casebook.operators.watching import assign_watchers
from casebook.schema import SCHEMAS
from casebook.sources.registry import Registry

AS_OF = dt.date(2024, 6, 15)


def check(db):
    """All of the promise, from the collected tables; returns how many were assigned."""
    living = {r.id for r in db["agent_info"].collect() if r.is_alive}
    on_earth = {r.id for r in db["alien_info"].collect() if r.alien_status_id == 2}
    watched = defaultdict(set)
    old = db["agent_alien"].collect()
    for r in old:
        if r.agent_info_id in living and r.start_date <= AS_OF and (r.end_date is None or r.end_date >= AS_OF):
            watched[r.agent_info_id].add(r.alien_info_id)
    waiting = on_earth - set().union(*watched.values())
    outcome = assign_watchers(db, AS_OF)
    given = outcome.results.collect()
    assert sorted(r.alien_info_id for r in given) == (sorted(waiting) if living else [])
    load = {agent: len(watched[agent] & on_earth) for agent in living}
    for r in given:
        assert r.start_date == AS_OF
        load[r.agent_info_id] += 1
    assert all(load[r.agent_info_id] <= min(load.values()) + 1 for r in given)
    rows = outcome.appends["agent_alien"].collect()
    last = max((r.id for r in old), default=0)
    assert sorted(r.id for r in rows) == list(range(last + 1, last + 1 + len(given)))
    assert {(r.alien_info_id, r.agent_info_id, r.start_date, r.end_date) for r in rows} == {(*r, None) for r in given}
    return len(given)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stored_registry(spark, request, folder):
    assert check(Registry(spark, request.getfixturevalue(folder))) > 0


def registry(spark, loads, waiting, dead=0):
    """A made-up registry: agent i watches ``loads[i]`` visitors, and others wait."""
    agents = [(i, i, "A", True) for i in range(len(loads))] + [(90 + i, 1, "B", False) for i in range(dead)]
    watches = [(agent, n) for agent, load in enumerate(loads) for n in range(load)]
    visitors = len(watches) + waiting
    rows = {
        "agent_info": agents,
        "alien_info": [(i, i, 2, *[None] * 7) for i in range(visitors)] + [(9999, 1, 1, *[None] * 7)],
        "agent_alien": [(i + 5, i, agent, AS_OF, None) for i, (agent, _) in enumerate(watches)],
    }
    return {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()}


@pytest.mark.parametrize(
    "loads, waiting", [([0], 7), ([5, 0, 2], 3), ([5, 0, 2], 4), ([3, 3, 3], 1), ([0, 9, 1, 1], 30), ([2, 4], 0), ([], 3)]
)
def test_levels(spark, monkeypatch, loads, waiting):
    monkeypatch.setattr(watching, "RUN", 2)
    assert check(registry(spark, loads, waiting, dead=1)) == (waiting if loads else 0)
