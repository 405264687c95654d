"""Register, apply, approve, arrive and report, each step applied to the snapshot the
previous one produced; the new visitor then shows on the agent's roster as reported."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from casebook.operators import roster, workflows
from casebook.sources.commands import parse_commands, split_commands
from casebook.sources.registry import Registry

AS_OF = dt.date(2024, 6, 15)


def frozen(db):
    """Materialise a snapshot so the next step plans against short lineage."""
    return {name: df.checkpoint(eager=True) for name, df in db.items()}


def test_register_apply_approve_arrive_report(spark, sf001):
    db = dict(Registry(spark, sf001))

    # Made-up registrations of two new visitors.
    registrations = spark.createDataFrame(
        [(1, "new-visitor-one", "opaque-hash-1"), (2, "new-visitor-two", "opaque-hash-2")],
        "cmd_id bigint, username string, passw_hash string",
    )
    registered = workflows.register_aliens(registrations, db)
    db = frozen(workflows.apply_outcome(db, registered))
    users = {
        r.username: r.id for r in db["app_user"].filter(F.col("username").startswith("new-visitor-")).collect()
    }
    assert len(users) == 2

    # Made-up application bodies, as a client would send them.
    planet = db["planet"].orderBy("id").first()["name"]
    skill = db["skill"].orderBy("id").first()["name"]
    bodies = spark.createDataFrame(
        [
            (f'{{"cmd_id": 1, "userid": "{users["new-visitor-one"]}", "planet_name": "{planet}", "visit_purp": "study", "staytime": "30", "skills": "{skill}, nope"}}',),
            (f'{{"cmd_id": 2, "userid": "{users["new-visitor-one"]}", "planet_name": "{planet}", "visit_purp": "again", "staytime": "9"}}',),
            (f'{{"cmd_id": 3, "userid": "{users["new-visitor-two"]}", "planet_name": "no such planet", "visit_purp": "x", "staytime": "5"}}',),
        ],
        "value string",
    )
    commands, rejects = split_commands(parse_commands(bodies, "alien_form"))
    assert rejects.count() == 0
    submitted = workflows.submit_applications(db, commands)
    results = {r.cmd_id: r for r in submitted.results.collect()}
    assert results[1].accepted and results[1].skills == [skill]
    assert results[2].reason == "pending visit"
    assert results[3].reason == "unknown planet"
    db = frozen(workflows.apply_outcome(db, submitted))

    # Approve the accepted visit.
    agent = db["agent_info"].filter("is_alive").orderBy("id").first()
    approval = spark.createDataFrame(
        [(1, results[1].request_id, users["new-visitor-one"], agent.user_id, "Ann", "Lee", 30, None, "Oslo", "Norway")],
        "cmd_id bigint, request_id bigint, creator_id bigint, executor_id bigint, first_name string, "
        "second_name string, age int, profession_name string, city string, country string",
    )
    approved = workflows.approve_visits(db, approval)
    assert [r.accepted for r in approved.results.collect()] == [True]
    db = frozen(workflows.apply_outcome(db, approved))
    record = db["alien_info"].filter(F.col("user_id") == users["new-visitor-one"]).first()
    assert record.first_name == "Ann"

    # The visitor arrives, watched by the living agent record.
    arrival = spark.createDataFrame([(1, record.id, agent.id)], "cmd_id bigint, alien_info_id bigint, agent_info_id bigint")
    arrived = workflows.register_arrivals(db, arrival, AS_OF)
    assert [r.accepted for r in arrived.results.collect()] == [True]
    db = frozen(workflows.apply_outcome(db, arrived))

    # The agent files a report for the day, and a second one with a bad score.
    filings = spark.createDataFrame(
        [(1, agent.id, record.id, AS_OF, 7, "calm"), (2, agent.id, record.id, AS_OF, 12, "loud")],
        "cmd_id bigint, agent_info_id bigint, alien_info_id bigint, report_date date, behavior int, description string",
    )
    filed = workflows.file_reports(db, filings, AS_OF)
    outcome = {r.cmd_id: r for r in filed.results.collect()}
    assert outcome[1].accepted and outcome[2].reason == "score out of range"
    db = frozen(workflows.apply_outcome(db, filed))

    status = roster.roster_report_status(db, AS_OF).filter(
        (F.col("agent_info_id") == agent.id) & (F.col("alien_info_id") == record.id)
    ).collect()
    assert [r.reported for r in status] == [True]
