"""Reading snapshots and relational databases: every file is checked, every table mapped."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from casebook.schema import SCHEMAS, TABLES
from casebook.sources.registry import SchemaMismatch, load_registry, verify_schema
from casebook.sources.relational import RELATIONAL_TABLES, from_relational
from casebook.sources.sinks import current_snapshot, replace_tables

# Made-up rows of a small relational database; its code ids differ from the registry's.
ROWS = {
    "user": ("id int, username string, passw_hash string, user_photo binary", [(1, "ann", "h1", None), (2, "bo", "h2", None)]),
    "role": ("id int, name string", [(7, "ALIEN"), (8, "AGENT")]),
    "user_roles": ("id int, user_id int, role_id int", [(1, 1, 7), (2, 2, 8)]),
    "request_type": ("id int, name string", [(4, "VISIT")]),
    "request_status": ("id int, name string", [(9, "PENDING")]),
    "planet": ("id int, name string, race string", [(1, "P", None)]),
    "skill": ("id int, name string", [(1, "sing"), (2, "cook")]),
    "profession": ("id int, name string", [(1, "chef"), (2, "idler")]),
    "skill_in_profession": ("id int, profession_id int, skill_id int", [(1, 1, 2), (2, 1, 1)]),
    "location": ("id int, city string, country string", [(5, "Oslo", "Norway")]),
    "alien_status": ("id int, name string", [(6, "ON EARTH")]),
    "alien_personality": (
        "id int, first_name string, second_name string, age int, profession_id int, location_id int, person_photo binary",
        [(3, "Ann", None, 40, 1, 5, None)],
    ),
    "alien_form": (
        "id int, user_id int, planet_id int, visit_purpose string, stay_time int, comment string",
        [(1, 1, 1, "rest", 9, None), (2, 1, 1, "work", 9, None)],
    ),
    "skill_in_alien_form": ("id int, alien_form_id int, skill_id int", [(1, 1, 1), (2, 1, 2)]),
    "request": (
        "id int, creator_id int, executor_id int, type_id int, status_id int, create_date timestamp, alien_form_id int",
        [(1, 1, None, 4, 9, None, 1), (2, 1, None, None, 9, None, 2)],
    ),
    "agent_info": ("id int, user_id int, nickname string, is_alive boolean", [(1, 2, "A", True)]),
    "alien_info": (
        "id int, departure_date date, alien_status_id int, user_id int, personality_id int",
        [(1, None, 6, 1, 3), (2, None, None, 1, None)],
    ),
    "warning": ("id int, alien_id int, name string, description string, warning_date date", []),
    "agent_alien": ("id int, alien_info_id int, agent_info_id int, start_date date, end_date date", [(1, 1, 1, dt.date(2024, 1, 1), None)]),
    "tracking_report": (
        "id int, report_date date, behavior int, description string, agent_alien_id int",
        [(1, dt.date(2024, 1, 2), 5, None, 1)],
    ),
}


@pytest.fixture(scope="module")
def relational(spark):
    assert set(ROWS) == set(RELATIONAL_TABLES)
    return {name: spark.createDataFrame(rows, schema) for name, (schema, rows) in ROWS.items()}


def test_relational_tables_become_a_registry(relational):
    db = from_relational(relational)
    assert set(db) == set(TABLES)
    assert all([(f.name, f.dataType) for f in db[t].schema] == [(f.name, f.dataType) for f in SCHEMAS[t]] for t in TABLES)
    found = {t: sorted((tuple(r) for r in db[t].collect()), key=lambda r: r[0]) for t in TABLES}
    assert found["profession"] == [(1, "chef", [1, 2]), (2, "idler", [])]
    assert found["user_roles"] == [(1, 1, 2), (2, 2, 1)]
    assert [r[-1] for r in found["alien_form"]] == ["cook,sing", ""]
    assert found["alien_info"] == [
        (1, 1, 2, None, "Ann", None, 40, 1, "Oslo", "Norway"),
        (2, 1, None, None, None, None, None, None, None, None),
    ]
    assert [(r[3], r[4]) for r in found["request"]] == [(1, 1), (None, 1)]
    assert len(found["tracking_report"]) == 1 and found["warning"] == []


def test_a_relational_column_that_is_missing_is_an_error(relational):
    with pytest.raises(AnalysisException):
        from_relational({**relational, "planet": relational["planet"].drop("race")})


def test_one_file_of_another_type_fails_the_load(spark, tmp_path):
    planets = spark.createDataFrame([(1, "P", "r")], SCHEMAS["planet"])
    path = str(tmp_path / "planet.parquet")
    planets.write.parquet(path)
    verify_schema(spark, str(tmp_path), "planet")
    planets.selectExpr("cast(id as int) id", "name", "race").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        verify_schema(spark, str(tmp_path), "planet")


def test_a_refreshed_snapshot_loads(spark, relational, tmp_path):
    replace_tables(spark, from_relational(relational), str(tmp_path))
    db = load_registry(spark, current_snapshot(spark, str(tmp_path)))
    assert db["request"].count() == 2
