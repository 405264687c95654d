"""Settling requests, against carrying out one decision after the other."""

from __future__ import annotations

import datetime as dt

import pytest

from casebook.operators.settlement import settle_requests
from casebook.plans import reference_sql, writes
from casebook.schema import SCHEMAS
from casebook.sources.registry import Registry
from compare import assert_same

DECISION = (
    "id long, request_id long, executor_id long, status_id long, decided_on date, first_name string, "
    "second_name string, age int, profession string, city string, country string"
)


def replay(db, decisions):
    """Requests, visitor records and warnings (visitor, day) after each decision in turn."""
    rows = lambda name: {r["id"]: r.asDict() for r in db[name].collect()}
    requests, records, forms = rows("request"), rows("alien_info"), rows("alien_form")
    agents = {r.user_id for r in db["user_roles"].collect() if r.role_id == 1} - {None}
    professions = {}
    for r in sorted(db["profession"].collect(), key=lambda r: -r.id):
        professions[r.name] = r.id
    warnings, refused = [], set()
    for d in sorted(decisions.collect(), key=lambda r: r.id):
        request = requests.get(d.request_id)
        visit = request and request["type_id"] == 1 and d.status_id == 2
        if (
            not request
            or request["status_id"] != 1
            or d.status_id not in (2, 3)
            or d.executor_id not in agents
            or (visit and (d.first_name is None or d.age is None or d.age < 0))
        ):
            refused.add(d.id)
            continue
        request.update(status_id=d.status_id, executor_id=d.executor_id)
        if d.status_id == 3:
            continue
        owner = forms.get(request["alien_form_id"], {}).get("user_id")
        for record in [r for r in records.values() if owner is not None and r["user_id"] == owner]:
            if request["type_id"] == 1:
                names = ["first_name", "second_name", "age", "city", "country"]
                record.update({c: d[c] for c in names}, profession_id=professions.get(d.profession))
            elif request["type_id"] == 2:
                warnings.append((record["id"], d.decided_on))
            elif request["type_id"] == 3:
                record["alien_status_id"] = 4
            elif request["type_id"] == 4:
                record.update(alien_status_id=3, departure_date=d.decided_on)
    return requests, records, warnings, refused


def check(db, decisions):
    requests, records, warnings, refused = replay(db, decisions)
    outcome = settle_requests(db, decisions)
    listed = lambda df: sorted(map(tuple, df.collect()), key=repr)
    whole = lambda rows: sorted((tuple(r.values()) for r in rows.values()), key=repr)
    assert listed(outcome.replaces["request"]) == whole(requests)
    assert listed(outcome.replaces["alien_info"]) == whole(records)
    assert {r.id for r in outcome.rejects.collect()} == refused
    added = outcome.appends["warning"].orderBy("id").collect()
    last = max((r.id for r in db["warning"].collect()), default=0)
    assert [r.id for r in added] == list(range(last + 1, last + 1 + len(warnings)))
    assert sorted((r.alien_id, r.warning_date) for r in added) == sorted(warnings)
    assert sum(r.n_warnings for r in outcome.results.collect()) == len(warnings)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stored_decisions_in_turn(spark, request, folder):
    path = request.getfixturevalue(folder)
    check(Registry(spark, path), spark.read.parquet(f"{path}/decision.parquet"))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_records_acted_on(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert assert_same(writes.settle_requests(spark, path), reference_sql("settle_requests"), path) > 0


def test_last_approval_wins_column_by_column(spark):
    """Made-up requests of one account with two records: every type twice, decided in turn."""
    day = lambda n: dt.date(2024, 1, n)
    rows = {
        "profession": [(1, "baker", []), (5, "baker", []), (7, "miner", [])],
        "user_roles": [(1, 9, 1), (2, 3, 2)],
        "alien_form": [(1, 3, 1, "x", 1, None, None)],
        "alien_info": [(1, 3, 2, None, "A", "B", 1, 1, "c", "d"), (2, 3, None, None, None, None, None, None, None, None)],
        "request": [(i, 3, None, 1 + (i - 1) // 2, 1, None, 1) for i in range(1, 9)],
        "warning": [(40, 1, "old", None, None)],
    }
    db = {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()}
    person = ("Ann", "Lee", 30, "baker", "Oslo", "NO")
    nobody = (None,) * 6
    decisions = [
        (1, 7, 9, 2, day(1), *nobody),
        (2, 1, 9, 2, day(2), *person),
        (3, 2, 9, 2, day(3), "Bo", None, 0, "Baker", None, None),
        (4, 5, 9, 2, day(4), *nobody),
        (5, 3, 9, 2, day(5), *nobody),
        (6, 4, 9, 2, day(5), *nobody),
        (7, 1, 9, 3, day(6), *nobody),
        (8, 6, 3, 2, day(6), *nobody),
        (9, 6, 9, 3, day(6), *nobody),
        (10, 99, 9, 2, day(6), *person),
        (11, 8, None, None, day(6), *nobody),
    ]
    decisions = spark.createDataFrame(decisions, DECISION)
    check(db, decisions)
    first = settle_requests(db, decisions).results.orderBy("alien_info_id").first()
    assert tuple(first) == (1, 4, day(1), "Bo", None, 0, None, None, None, 2)
    none = settle_requests(db, decisions.filter("false"))
    assert none.results.count() == none.appends["warning"].count() == 0
