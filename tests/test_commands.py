"""Command parsing and the decision workflows, on small batches built here."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from casebook.operators import workflows
from casebook.plans import writes
from casebook.schema import APPROVED, ON_EARTH, PENDING, REJECTED
from casebook.sources.commands import parse_commands, split_commands
from casebook.sources.registry import Registry

AS_OF = dt.date(2024, 6, 15)


def lines(spark, *texts):
    return spark.createDataFrame([(t,) for t in texts], "value string")


def test_report_bodies_parse_numeric_strings_and_iso_dates(spark):
    # Made-up report bodies: good ones with numbers as strings or numbers, then broken ones.
    parsed = parse_commands(
        lines(
            spark,
            '{"cmd_id": 1, "agent_info_id": "5", "alien_info_id": 7, "report_date": "2024-01-15", "behavior": " 8 "}',
            '{"cmd_id": "2", "agent_info_id": 5, "alien_info_id": "7", "report_date": "2024-01-16", "behavior": "3", "description": "calm"}',
            '{"cmd_id": 3, "agent_info_id": 5, "alien_info_id": 7, "report_date": "2022-28-28", "behavior": "3"}',
            '{"cmd_id": 4, "agent_info_id": 5, "alien_info_id": 7, "report_date": "2022", "behavior": "3"}',
            '{"cmd_id": 5, "agent_info_id": "five", "alien_info_id": 7, "report_date": "2024-01-16", "behavior": "3"}',
            '{"cmd_id": 6, "alien_info_id": 7, "report_date": "2024-01-16", "behavior": "3"}',
            "not json at all",
            '{"agent_info_id": 5}',
            None,
        ),
        "report",
    )
    commands, rejects = split_commands(parsed)
    got = {r.cmd_id: r for r in commands.collect()}
    assert set(got) == {1, 2}
    assert (got[1].agent_info_id, got[1].alien_info_id, got[1].report_date, got[1].behavior) == (5, 7, dt.date(2024, 1, 15), 8)
    assert got[2].description == "calm" and got[1].description is None
    reasons = sorted((r.cmd_id or 0, r.reason) for r in rejects.collect())
    assert reasons == [
        (0, "malformed JSON"),
        (0, "malformed JSON"),
        (0, "missing cmd_id"),
        (3, "bad report_date"),
        (4, "bad report_date"),
        (5, "bad agent_info_id"),
        (6, "missing agent_info_id"),
    ]


def test_form_bodies_split_skills_and_registrations_hide_the_password(spark):
    forms = parse_commands(
        lines(
            spark,
            '{"cmd_id": 1, "userid": "3", "planet_name": "planet1", "visit_purp": "study", "staytime": "20", "skills": "skill1, skill2,,skill1 ,"}',
            '{"cmd_id": 2, "userid": "3", "planet_name": "planet1", "visit_purp": "study", "staytime": "2x"}',
        ),
        "alien_form",
    ).collect()
    first = [r for r in forms if r.cmd_id == 1][0]
    assert first.skills == ["skill1", "skill2", "skill1"] and first.stay_time == 20 and first.reason is None
    assert [r.reason for r in forms if r.cmd_id == 2] == ["bad stay_time"]
    # Made-up credentials, only to check that a rejected registration keeps no password.
    reg = parse_commands(
        lines(spark, '{"cmd_id": 9, "user": {"username": "neo", "password": "hunter2", "alien": "maybe"}}'), "register"
    ).collect()
    assert reg[0].reason == "bad alien" and reg[0].value is None


def test_rejection_changes_only_pending_requests(spark, odd):
    db = Registry(spark, odd)
    decisions = db["request"].select(F.col("id").alias("cmd_id"), F.col("id").alias("request_id"))
    outcome = workflows.reject_requests(db, decisions)
    results = {r.request_id: r for r in outcome.results.collect()}
    before = {r.id: r for r in db["request"].collect()}
    after = {r.id: r for r in outcome.replaces["request"].collect()}
    assert set(results) == set(before) == set(after)
    for rid, r in results.items():
        assert r.accepted == (before[rid].status_id == PENDING)
        assert after[rid].status_id == (REJECTED if r.accepted else before[rid].status_id)
        assert after[rid].executor_id == before[rid].executor_id


def test_approval_needs_a_pending_visit_by_its_creator(spark, odd):
    db = Registry(spark, odd)
    visits = db["request"].filter("type_id = 1").select(
        F.col("id").alias("cmd_id"),
        F.col("id").alias("request_id"),
        "creator_id",
        F.lit(999).cast("long").alias("executor_id"),
        F.lit("Ann").alias("first_name"),
        F.lit(None).cast("string").alias("second_name"),
        F.lit(30).alias("age"),
        F.lit("no such profession").alias("profession_name"),
        F.lit("Oslo").alias("city"),
        F.lit("Norway").alias("country"),
    )
    wrong_creator = visits.withColumn("cmd_id", -F.col("cmd_id")).withColumn("creator_id", F.col("creator_id") + 1)
    outcome = workflows.approve_visits(db, visits.unionByName(wrong_creator))
    results = outcome.results.collect()
    assert len(results) == 2 * visits.count()
    assert all(not r.accepted for r in results if r.cmd_id < 0)
    accepted = {r.request_id: r for r in results if r.accepted}
    pending = {r.id for r in db["request"].filter("type_id = 1 AND status_id = 1").collect()}
    assert set(accepted) <= pending
    stored = {r.id: r for r in outcome.replaces["request"].filter(F.col("id").isin(list(accepted) or [-1])).collect()}
    assert all(stored[i].status_id == APPROVED and stored[i].executor_id == 999 for i in accepted)
    people = {r.id: r for r in outcome.replaces["alien_info"].collect()}
    for r in accepted.values():
        assert people[r.alien_info_id].first_name == "Ann" and people[r.alien_info_id].profession_id is None


def test_update_by_key_writes_nulls_and_skips_unknown_keys(spark):
    table = spark.createDataFrame([(1, "a", 5), (2, "b", 6)], "id bigint, name string, n int")
    patches = spark.createDataFrame([(1, None), (3, "c")], "id bigint, name string")
    patched, applied, refused = workflows.update_by_key(table, patches)
    assert sorted(tuple(r) for r in patched.collect()) == [(1, None, 5), (2, "b", 6)]
    assert [r.id for r in applied.collect()] == [1]
    assert [tuple(r) for r in refused.collect()] == [(3, "c", "no such row")]


def test_arrivals_set_status_departure_and_a_living_watcher(spark, odd):
    db = Registry(spark, odd)
    living = db["agent_info"].filter("is_alive").agg(F.min("id")).first()[0]
    dead = db["agent_info"].filter("NOT is_alive").agg(F.min("id")).first()[0]
    arrivals = db["alien_info"].select(
        F.col("id").alias("cmd_id"),
        F.col("id").alias("alien_info_id"),
        F.when(F.col("id") % 2 == 0, F.lit(living)).otherwise(F.lit(dead)).cast("long").alias("agent_info_id"),
    )
    outcome = workflows.register_arrivals(db, arrivals, AS_OF)
    results = outcome.results.collect()
    assert len(results) == db["alien_info"].count()
    assert all(not r.accepted for r in results if r.agent_info_id == dead)
    records = {r.id: r for r in outcome.replaces["alien_info"].collect()}
    stays = {
        r.user_id: r.stay_time for r in workflows.latest_forms(db).collect()
    }
    for r in results:
        if r.accepted:
            rec = records[r.alien_info_id]
            assert rec.alien_status_id == ON_EARTH
            assert rec.departure_date == AS_OF + dt.timedelta(days=stays[rec.user_id])
    new = outcome.appends["agent_alien"].collect()
    assert len(new) == sum(r.accepted for r in results)
    assert all(a.agent_info_id == living and a.start_date == AS_OF for a in new)


def test_defaults_fill_only_what_is_missing(spark):
    agents = spark.createDataFrame([(1, 10, "A")], "id bigint, user_id bigint, nickname string")
    assert workflows.apply_defaults("agent_info", agents, AS_OF).first().is_alive is True
    requests = spark.createDataFrame([(1, None), (2, 2)], "id bigint, status_id bigint")
    filled = {r.id: r.status_id for r in workflows.apply_defaults("request", requests, AS_OF).collect()}
    assert filled == {1: PENDING, 2: 2}
    reports = spark.createDataFrame([(1, 3)], "id bigint, behavior int")
    assert workflows.apply_defaults("tracking_report", reports, AS_OF).first().report_date == AS_OF


def test_approving_sanctions_carries_them_out(spark, odd):
    from casebook.schema import DEPORTED, NEUTRALIZED

    db = Registry(spark, odd)
    decisions = db["request"].select(
        F.col("id").alias("cmd_id"), F.col("id").alias("request_id"), F.lit(42).cast("long").alias("executor_id")
    )
    outcome = workflows.approve_sanctions(db, decisions, AS_OF)
    results = {r.request_id: r for r in outcome.results.collect()}
    before = {r.id: r for r in db["request"].collect()}
    after = {r.id: r for r in outcome.replaces["request"].collect()}
    for rid, r in results.items():
        sanction = before[rid].type_id in (2, 3, 4)
        assert r.accepted == (sanction and before[rid].status_id == PENDING)
        if r.accepted:
            assert after[rid].status_id == APPROVED and after[rid].executor_id == 42
        else:
            assert after[rid].status_id == before[rid].status_id
    warned = {r.description for r in outcome.appends["warning"].collect()}
    accepted_warnings = {rid for rid, r in results.items() if r.accepted and before[rid].type_id == 2 and r.n_records}
    assert warned == {f"sanction request {rid}" for rid in accepted_warnings}
    records = {r.id: r for r in outcome.replaces["alien_info"].collect()}
    assert any(r.alien_status_id in (DEPORTED, NEUTRALIZED) for r in records.values())


def test_a_small_decision_batch_reads_requests_without_shuffling_them(spark, odd):
    db = Registry(spark, odd)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Far below the tables' sizes at scale, and above a small batch's.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "16KB")
    try:
        decisions = spark.createDataFrame([(1, 5), (2, 7)], "cmd_id bigint, request_id bigint")
        narrowed = workflows.rows_for(db["request"], decisions, "request_id")
        plan = narrowed._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert sorted(r.id for r in narrowed.collect()) == sorted(
        r.id for r in db["request"].filter(F.col("id").isin(5, 7)).collect()
    )


def test_of_two_patches_for_a_key_copies_count_once_and_contradictions_not(spark):
    table = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, name string")
    patches = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y"), (2, "z")], "id bigint, name string")
    patched, applied, refused = workflows.update_by_key(table, patches)
    assert sorted(tuple(r) for r in patched.collect()) == [(1, "x"), (2, "b")]
    assert [tuple(r) for r in applied.collect()] == [(1, "x")]
    assert sorted(tuple(r) for r in refused.collect()) == [(2, "y", "contradictory"), (2, "z", "contradictory")]


def test_the_later_of_two_approvals_gives_the_identity(spark, odd):
    db = dict(Registry(spark, odd))
    record = db["alien_info"].filter("user_id is not null").orderBy("id").first()
    columns = "id bigint, creator_id bigint, executor_id bigint, type_id bigint, status_id bigint"
    db["request"] = spark.createDataFrame([(i, record.user_id, None, 1, PENDING) for i in (1, 2)], columns)
    decisions = spark.createDataFrame(
        [(7, 1, record.user_id, 9, "First", "A", 30, "x", "c", "d"), (8, 2, record.user_id, 9, "Last", None, 31, "x", "c", "d")],
        "cmd_id bigint, request_id bigint, creator_id bigint, executor_id bigint, first_name string,"
        " second_name string, age int, profession_name string, city string, country string",
    )
    for order in ("cmd_id", "-cmd_id"):
        outcome = workflows.approve_visits(db, decisions.orderBy(F.expr(order)).repartition(3))
        people = outcome.replaces["alien_info"].filter(F.col("id") == record.id).collect()
        assert {(p.first_name, p.second_name, p.age) for p in people} == {("Last", None, 31)}


def test_a_taken_username_is_refused(spark, odd):
    db = Registry(spark, odd)
    taken = db["app_user"].filter("length(trim(username)) between 1 and 64").orderBy("id").first().username
    commands = spark.createDataFrame([(1, taken, "h"), (2, "nobody-has-this", "h")], "cmd_id bigint, username string, passw_hash string")
    for register in (workflows.register_agents, workflows.register_aliens):
        assert {r.cmd_id: r.accepted for r in register(commands, db).results.collect()} == {1: False, 2: True}


def test_dead_agents_file_no_sanctions(spark, odd):
    db = dict(Registry(spark, odd))
    pairs = workflows.watched_by(db, db["agent_alien"].select("alien_info_id").distinct())
    filings = pairs.select("agent_user_id", "alien_info_id").distinct().select(
        F.xxhash64("agent_user_id", "alien_info_id").alias("cmd_id"), "*", F.lit(2).cast("long").alias("type_id")
    )
    db["agent_info"] = db["agent_info"].withColumn("is_alive", F.lit(False))
    results = workflows.file_sanctions(db, filings).results.collect()
    assert results and not any(r.accepted for r in results)


def test_new_warnings_get_ids_and_dates_or_a_reason(spark, sf001):
    db = Registry(spark, sf001)
    visitor = db["alien_info"].agg(F.min("id")).first()[0]
    top = db["warning"].agg(F.max("id")).first()[0]
    day = dt.date(2024, 1, 2)
    # Made-up warnings; a name of 64 characters outside ASCII is just short enough.
    rows = [
        (9, visitor, "late", None, day),
        (3, visitor, "\u00e9" * 64, "twice", None),
        (4, -1, "x" * 65, None, None),
        (5, visitor, "x" * 65, None, day),
        (6, None, "nobody", None, day),
        (7, visitor, None, None, day),
    ]
    submitted = spark.createDataFrame(
        rows, "source_id long, alien_id long, name string, description string, warning_date date"
    )
    out = {r.source_id: r for r in writes.issue_warnings(spark, sf001, submitted, AS_OF).collect()}
    assert {k: r.id for k, r in out.items()} == {3: top + 1, 7: top + 2, 9: top + 3, 4: None, 5: None, 6: None}
    assert [out[k].reason for k in (3, 4, 5, 6)] == [None, "unknown visitor", "long name", "unknown visitor"]
    assert [out[k].warning_date for k in (3, 4, 5)] == [AS_OF, AS_OF, day]
    folder = max(glob.glob(f"{spark.conf.get('casebook.output.dir')}/issue_warnings/*"), key=os.path.getmtime)
    table = spark.read.parquet(f"{folder}/warning.parquet")
    assert table.filter(F.col("id") <= top).exceptAll(db["warning"]).count() == 0
    assert table.count() == db["warning"].count() + 3
    assert spark.read.parquet(f"{folder}/rejects.parquet").count() == 3
