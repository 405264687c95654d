"""Batch workflows: commands in, new tables, per-command results and rejects out.

A stored procedure changes one row per call.  Here a workflow takes a DataFrame of
commands, decides every command at once, and returns ``Outcome``: the result row per
command plus the rows to write to each table.  Commands that are invalid in themselves
are refused first; conflicts between valid commands are then settled by keeping the
lowest command id (an aggregate, never a window over a hot key).  Decisions are stored
once; results, rejects and table rows are all read from what was stored.  New surrogate
keys come from ``allocate_ids`` above each table's high-water mark.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.functions.columns import within
from casebook.operators.keys import allocate_ids, free_nicknames, high_water_mark, positions
from casebook.operators.skills import empty_names, form_skill_links, form_skill_names
from casebook.session import stored
from casebook.schema import (
    AGENT,
    ALIEN,
    APPROVED,
    DEPORTATION,
    DEPORTED,
    MAX_LENGTH,
    NEUTRALIZATION,
    NEUTRALIZED,
    NOT_ON_EARTH,
    ON_EARTH,
    PENDING,
    REJECTED,
    SCHEMAS,
    VISIT,
    WARNING,
)

Db = Mapping[str, DataFrame]


@dataclass
class Outcome:
    """Per-command results and the rows each table gains or is replaced by."""

    results: DataFrame
    appends: dict[str, DataFrame] = field(default_factory=dict)
    replaces: dict[str, DataFrame] = field(default_factory=dict)
    rejects: DataFrame | None = None


def _day(as_of: dt.date | str) -> Column:
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def conform(df: DataFrame, table: str) -> DataFrame:
    """``df`` with exactly the declared columns of ``table`` (absent ones NULL)."""
    cols = []
    for f in SCHEMAS[table].fields:
        col = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(col.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def first_reason(*checks: tuple[Column, str]) -> Column:
    """The first reason whose test is true, else NULL (accepted)."""
    expr = None
    for test, reason in checks:
        expr = F.when(test, F.lit(reason)) if expr is None else expr.when(test, F.lit(reason))
    return expr


def first_per_key(valid: DataFrame, key: list[str], order: str = "cmd_id") -> DataFrame:
    """The ``order`` values that come first for their key (one per key)."""
    return valid.groupBy(*key).agg(F.min(order).alias(order)).select(order)


# ---------------------------------------------------------------- registration


def decide_registrations(commands: DataFrame, existing_users: DataFrame | None = None) -> DataFrame:
    """(cmd_id, username, alien, accepted, reason): 'invalid', then 'taken'.  Commands
    without an ``alien`` flag register agents."""
    if "alien" not in commands.columns:
        commands = commands.withColumn("alien", F.lit(False))
    invalid = F.col("username").isNull() | (F.length("username") > 64) | F.col("passw_hash").isNull()
    marked = commands.withColumn("_invalid", invalid)
    valid = marked.filter(~F.col("_invalid"))
    if existing_users is not None:
        valid = valid.join(existing_users.select("username"), "username", "left_anti")
    winners = first_per_key(valid, ["username"]).withColumn("_first", F.lit(True))
    decided = marked.join(winners, "cmd_id", "left")
    reason = first_reason((F.col("_invalid"), "invalid"), (F.col("_first").isNull(), "taken"))
    decided = decided.select("cmd_id", "username", "passw_hash", "alien", reason.alias("reason")).withColumn(
        "accepted", F.col("reason").isNull()
    )
    return stored(decided, "registrations")


def _new_accounts(db: Db | None, accepted: DataFrame, role: Column) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Accounts and role grants for accepted commands, with new ids in cmd_id order."""
    user_hw = high_water_mark(db["app_user"]) if db is not None else 0
    grant_hw = high_water_mark(db["user_roles"]) if db is not None else 0
    placed = allocate_ids(accepted, ["cmd_id"], user_hw, name="user_id")
    placed = placed.withColumn("grant_id", F.col("user_id") - F.lit(user_hw) + F.lit(grant_hw))
    accounts = conform(placed.select(F.col("user_id").alias("id"), "username", "passw_hash"), "app_user")
    grants = conform(
        placed.select(F.col("grant_id").alias("id"), "user_id", role.cast("long").alias("role_id")), "user_roles"
    )
    return placed, accounts, grants


def register_users(commands: DataFrame, db: Db | None = None) -> Outcome:
    """Replay registrations into ``db`` (an empty registry when None); grant ALIEN when
    the command says so, else AGENT.  Results never carry the hash."""
    decided = decide_registrations(commands, db["app_user"] if db is not None else None)
    placed, accounts, grants = _new_accounts(
        db, decided.filter("accepted"), F.when(F.col("alien"), F.lit(ALIEN)).otherwise(F.lit(AGENT))
    )
    results = decided.select("cmd_id", "username", "accepted", "reason", "alien")
    return Outcome(results, appends={"app_user": accounts, "user_roles": grants})


def register_agents(commands: DataFrame, db: Db, replay: bool = False) -> Outcome:
    """Register agents: account, AGENT grant and a living record with the k-th free
    nickname for the k-th accepted command in cmd_id order.

    A username that an account holds is refused; with ``replay`` no name counts as taken,
    for commands from which the stored accounts came."""
    decided = decide_registrations(commands, None if replay else db["app_user"])
    accepted = decided.filter("accepted")
    placed, accounts, grants = _new_accounts(db, accepted, F.lit(AGENT))
    n = placed.count()
    names = free_nicknames(db["agent_info"], n).withColumnRenamed("rank", "_k")
    # New user ids are gap-free in cmd_id order, so the k-th command is user_hw + k.
    user_hw = high_water_mark(db["app_user"])
    ordered = placed.select("cmd_id", "user_id", (F.col("user_id") - F.lit(user_hw)).alias("_k"))
    named = ordered.join(names, "_k")
    agent_hw = high_water_mark(db["agent_info"])
    records = conform(
        named.select(
            (F.col("_k") + F.lit(agent_hw)).alias("id"), "user_id", "nickname", F.lit(True).alias("is_alive")
        ),
        "agent_info",
    )
    results = decided.join(named.select("cmd_id", "nickname"), "cmd_id", "left").select(
        "cmd_id", "accepted", "reason", "nickname"
    )
    return Outcome(results, appends={"app_user": accounts, "user_roles": grants, "agent_info": records})


def register_aliens(commands: DataFrame, db: Db, replay: bool = False) -> Outcome:
    """Register visitors: account, ALIEN grant and a NOT ON EARTH record, no identity.

    Taken usernames are refused unless ``replay``, as for ``register_agents``."""
    decided = decide_registrations(commands, None if replay else db["app_user"])
    placed, accounts, grants = _new_accounts(db, decided.filter("accepted"), F.lit(ALIEN))
    alien_hw = high_water_mark(db["alien_info"])
    user_hw = high_water_mark(db["app_user"])
    records = conform(
        placed.select(
            (F.col("user_id") - F.lit(user_hw) + F.lit(alien_hw)).alias("id"),
            "user_id",
            F.lit(NOT_ON_EARTH).alias("alien_status_id"),
        ),
        "alien_info",
    )
    results = decided.select(
        "cmd_id", "accepted", "reason", F.when(F.col("accepted"), F.lit("NOT ON EARTH")).alias("status")
    )
    return Outcome(results, appends={"app_user": accounts, "user_roles": grants, "alien_info": records})


# ---------------------------------------------------------------- applications


def application_checks(forms: DataFrame, db: Db) -> DataFrame:
    """Forms with the first reason they fail on their own (no account, not an alien,
    unknown planet, bad purpose, bad stay) and their planet name."""
    accounts = db["app_user"].select(F.col("id").alias("user_id")).distinct().withColumn("_account", F.lit(True))
    aliens = (
        db["user_roles"].filter(F.col("role_id") == ALIEN).select("user_id").distinct().withColumn("_alien", F.lit(True))
    )
    planets = db["planet"].select(F.col("id").alias("planet_id"), F.col("name").alias("planet_name"))
    checked = forms.join(accounts, "user_id", "left").join(aliens, "user_id", "left").join(planets, "planet_id", "left")
    reason = first_reason(
        (F.col("_account").isNull(), "no account"),
        (F.col("_alien").isNull(), "not an alien"),
        (F.col("planet_id").isNull() | F.col("planet_name").isNull(), "unknown planet"),
        (F.col("visit_purpose").isNull() | (F.length("visit_purpose") > 64), "bad purpose"),
        (F.col("stay_time").isNull() | (F.col("stay_time") < 1), "bad stay"),
    )
    return checked.withColumn("reason", reason).drop("_account", "_alien")


def decide_applications(forms: DataFrame, db: Db, pending_users: DataFrame | None = None) -> DataFrame:
    """Applications in id order: invalid ones are refused first, then each user's
    lowest valid form wins and later ones are refused as 'pending visit'.
    ``pending_users`` (user_id) already hold a pending visit from earlier batches."""
    checked = application_checks(forms, db)
    valid = checked.filter(F.col("reason").isNull())
    if pending_users is not None:
        valid = valid.join(pending_users.select("user_id"), "user_id", "left_anti")
    winners = first_per_key(valid, ["user_id"], order="id").withColumn("_first", F.lit(True))
    decided = checked.join(winners, "id", "left").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("_first").isNull(), F.lit("pending visit")))
    )
    return decided.drop("_first").withColumn("accepted", F.col("reason").isNull())


def ingest_applications(
    db: Db,
    forms: DataFrame | None = None,
    pending_users: DataFrame | None = None,
    last_request: int | None = None,
) -> Outcome:
    """Validate submitted forms, keep one pending visit per applicant, and produce the
    forms, PENDING VISIT requests and skill links to write; rejects keep their reason.

    New requests are numbered above ``last_request``, by default the highest stored id."""
    if forms is None:
        forms = db["alien_form"]
    return take_applications(db, decide_applications(forms, db, pending_users), last_request)


def take_applications(db: Db, decided: DataFrame, last_request: int | None = None) -> Outcome:
    """What ``ingest_applications`` writes for forms that are decided already: they have their
    ``planet_name``, ``reason`` and whether they are ``accepted``."""
    names = form_skill_names(decided.select("id", "skills"), db["skill"]).withColumnRenamed("alien_form_id", "id")
    decided = decided.join(names.withColumnRenamed("skills", "_names"), "id", "left").withColumn(
        "skill_names", F.coalesce("_names", empty_names())
    ).drop("_names")
    decided = stored(decided, "applications")
    accepted = decided.filter("accepted")
    if last_request is None:
        last_request = high_water_mark(db["request"])
    requests = conform(
        allocate_ids(accepted.select(F.col("id").alias("alien_form_id"), "user_id"), ["alien_form_id"], last_request)
        .select(
            F.col("new_id").alias("id"),
            F.col("user_id").alias("creator_id"),
            F.lit(VISIT).alias("type_id"),
            F.lit(PENDING).alias("status_id"),
            "alien_form_id",
        ),
        "request",
    )
    links = form_skill_links(accepted.select("id", "skills"), db["skill"]).select("alien_form_id", "skill_id")
    results = decided.select(
        F.col("id").alias("form_id"),
        "user_id",
        "accepted",
        "reason",
        "planet_name",
        F.col("skill_names").alias("skills"),
    )
    return Outcome(
        results,
        appends={"alien_form": conform(accepted, "alien_form"), "request": requests, "skill_in_alien_form": links},
        rejects=decided.filter(~F.col("accepted")).select(*SCHEMAS["alien_form"].names, "reason"),
    )


def submit_applications(db: Db, commands: DataFrame, unread: DataFrame | None = None) -> Outcome:
    """Applications as clients send them (parsed ``alien_form`` commands: cmd_id, user_id,
    planet_name, visit_purpose, stay_time, comment, skills as a list).

    The planet is found by name (the lowest id holding it); an applicant who already has
    a stored PENDING VISIT, or a lower accepted command, is refused; every other check is
    that of ``ingest_applications``.  Accepted forms get new ids in cmd_id order, and
    their visit requests and skill links follow those ids.

    ``unread`` has the bodies that could not be parsed (cmd_id, reason, value): they are
    refused with their reason and kept among the rejects.
    """
    planets = (
        db["planet"]
        .filter(F.col("name").isNotNull())
        .groupBy(F.col("name").alias("planet_name"))
        .agg(F.min("id").alias("planet_id"))
    )
    forms = commands.join(planets, "planet_name", "left").select(
        F.col("cmd_id").alias("id"),
        "user_id",
        "planet_id",
        "visit_purpose",
        "stay_time",
        "comment",
        F.array_join(F.coalesce("skills", empty_names()), ",").alias("skills"),
    )
    pending = (
        db["request"]
        .filter((F.col("type_id") == VISIT) & (F.col("status_id") == PENDING) & F.col("creator_id").isNotNull())
        .select(F.col("creator_id").alias("user_id"))
        .distinct()
    )
    outcome = ingest_applications(db, forms=forms, pending_users=pending)
    accepted = outcome.results.filter("accepted").select(F.col("form_id").alias("cmd_id"))
    ids = allocate_ids(accepted, ["cmd_id"], high_water_mark(db["alien_form"]), name="new_form_id").select(
        "cmd_id", "new_form_id"
    )

    def renumber(df: DataFrame, column: str) -> DataFrame:
        moved = df.join(ids.withColumnRenamed("cmd_id", column), column).drop(column)
        return moved.withColumnRenamed("new_form_id", column)

    forms_out = conform(renumber(outcome.appends["alien_form"], "id"), "alien_form")
    requests_out = conform(renumber(outcome.appends["request"], "alien_form_id"), "request")
    links_out = renumber(outcome.appends["skill_in_alien_form"], "alien_form_id").select("alien_form_id", "skill_id")
    results = (
        outcome.results.withColumnRenamed("form_id", "cmd_id")
        .join(ids, "cmd_id", "left")
        .join(requests_out.select(F.col("alien_form_id").alias("new_form_id"), F.col("id").alias("request_id")), "new_form_id", "left")
        .select("cmd_id", "user_id", "accepted", "reason", F.col("new_form_id").alias("alien_form_id"), "request_id", "planet_name", "skills")
    )
    rejects = outcome.rejects
    if unread is not None:
        refused = unread.select("cmd_id", F.lit(False).alias("accepted"), "reason")
        results = results.unionByName(refused, allowMissingColumns=True)
        rejects = unread if rejects is None else rejects.unionByName(unread, allowMissingColumns=True)
    return Outcome(
        results,
        appends={"alien_form": forms_out, "request": requests_out, "skill_in_alien_form": links_out},
        rejects=rejects,
    )


def apply_outcome(db: Db, outcome: Outcome) -> dict[str, DataFrame]:
    """The snapshot after a workflow: replaced tables swapped in, appended rows added.

    Rows for tables outside the registry (such as skill links) are not part of it.
    """
    out = {}
    for name in SCHEMAS:
        table = outcome.replaces.get(name, db[name])
        if name in outcome.appends:
            table = table.unionByName(conform(outcome.appends[name], name))
        out[name] = table
    return out


# ---------------------------------------------------------------- reports


def decide_reports(reports: DataFrame, db: Db) -> DataFrame:
    """Each distinct report with its first failing reason: no assignment, score out of
    range, outside assignment.  Copies share their id and are decided once."""
    distinct = reports.dropDuplicates(["id"])
    periods = db["agent_alien"].select(F.col("id").alias("agent_alien_id"), "start_date", "end_date").withColumn(
        "_known", F.lit(True)
    )
    joined = distinct.join(periods, "agent_alien_id", "left")
    reason = first_reason(
        (F.col("_known").isNull(), "no assignment"),
        (~F.col("behavior").between(0, 10) | F.col("behavior").isNull(), "score out of range"),
        (~within("report_date", "start_date", "end_date"), "outside assignment"),
    )
    return joined.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).drop(
        "start_date", "end_date", "_known"
    )


def ingest_reports(db: Db, reports: DataFrame | None = None) -> Outcome:
    if reports is None:
        reports = db["tracking_report"]
    decided = stored(decide_reports(reports, db), "reports")
    results = decided.select(
        F.col("id").alias("report_id"), "agent_alien_id", "report_date", "behavior", "accepted", "reason"
    )
    accepted = conform(decided.filter("accepted"), "tracking_report")
    return Outcome(results, appends={"tracking_report": accepted}, rejects=decided.filter(~F.col("accepted")))


def file_reports(db: Db, filings: DataFrame, as_of: dt.date | str) -> Outcome:
    """Reports filed by agents: (cmd_id, agent_info_id, alien_info_id, report_date,
    behavior, description[, filed_at]).

    Each filing is stored on the lowest-id assignment of its agent-visitor pair whose
    period covers the report date; a filing with no such assignment, or a score outside
    0..10, is refused.  Accepted reports get new ids in cmd_id order; ``filed_at`` defaults
    to the run date.  A filing that is delivered more than once is filed once.

    Texts travel with their filings, so these are moved as seldom as possible: once to the
    assignments of their pair, which come as one row, and once into the order of their ids.
    Accepted filings come first in that order, and everything is read from it.
    """
    pair = ["agent_info_id", "alien_info_id"]
    watches = db["agent_alien"].groupBy(*pair).agg(F.collect_list(F.struct("id", "start_date", "end_date")).alias("_watches"))
    covering = F.filter("_watches", lambda watch: within(F.col("report_date"), watch["start_date"], watch["end_date"]))
    reason = first_reason(
        (F.col("agent_alien_id").isNull(), "no assignment"),
        (F.col("behavior").isNull() | ~F.col("behavior").between(0, 10), "score out of range"),
    )
    decided = (
        filings.join(watches, pair, "left")
        .withColumn("agent_alien_id", F.array_min(F.transform(covering, lambda watch: watch["id"])))
        .drop("_watches")
        .withColumn("reason", reason)
        .withColumn("accepted", F.col("reason").isNull())
    )
    high_water = high_water_mark(db["tracking_report"])
    placed = positions(decided, [F.desc("accepted"), "cmd_id"], "_position", distinct=True)
    placed = placed.withColumn("report_id", F.when(F.col("accepted"), F.col("_position") + F.lit(high_water)))
    filed_at = F.col("filed_at") if "filed_at" in filings.columns else F.lit(None)
    reports = conform(
        placed.filter("accepted").select(
            F.col("report_id").alias("id"),
            "agent_alien_id",
            "report_date",
            "behavior",
            "description",
            F.coalesce(filed_at.cast("timestamp_ntz"), _day(as_of).cast("timestamp_ntz")).alias("filed_at"),
        ),
        "tracking_report",
    )
    results = placed.select(
        "cmd_id", "agent_info_id", "alien_info_id", "report_date", "accepted", "reason", "agent_alien_id", "report_id"
    )
    rejects = placed.filter(~F.col("accepted")).drop("_position", "report_id")
    return Outcome(results, appends={"tracking_report": reports}, rejects=rejects)


# ---------------------------------------------------------------- visitor status


def latest_forms(db: Db, users: DataFrame | None = None) -> DataFrame:
    """Per user, the form with the highest id and its stay (partial aggregation); with
    ``users`` (a ``user_id`` column) only for those users."""
    forms = db["alien_form"] if users is None else rows_for(db["alien_form"], users, "user_id", "user_id")
    return (
        forms
        .groupBy("user_id")
        .agg(F.max(F.struct("id", "stay_time")).alias("_f"))
        .select("user_id", F.col("_f.id").alias("alien_form_id"), F.col("_f.stay_time").alias("stay_time"))
    )


def _marked_patches(patches: DataFrame, key: str) -> tuple[DataFrame, list[str]]:
    columns = [c for c in patches.columns if c != key]
    # One patch for each key: copies are one, and patches that contradict each other are none.
    settled = (
        patches.select(key, F.struct(*columns).alias("_patch"))
        .distinct()
        .groupBy(key)
        .agg(F.first("_patch").alias("_patch"), F.count(F.lit(1)).alias("_versions"))
        .filter("_versions = 1")
        .select(key, "_patch.*")
    )
    marked = settled.select(key, *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn("_hit", F.lit(True))
    return stored(marked, "patches"), columns


def _patched(table: DataFrame, joined: DataFrame, columns: list[str]) -> DataFrame:
    out = []
    for c in table.columns:
        if c in columns:
            out.append(F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).cast(table.schema[c].dataType).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def rows_for(table: DataFrame, batch: DataFrame, batch_key: str, table_key: str = "id") -> DataFrame:
    """Rows of ``table`` whose ``table_key`` appears in a command batch's ``batch_key``.

    A batch is usually small beside the tables it touches.  Its distinct keys are stored,
    so the planner knows their size and broadcasts a small set into the semi-join: the
    table is read without being shuffled, and later joins see only the rows the batch names.
    """
    keys = batch.select(F.col(batch_key).alias(table_key)).filter(F.col(table_key).isNotNull()).distinct()
    return table.join(stored(keys, "batch-keys"), table_key, "left_semi")


def patch_rows(table: DataFrame, patches: DataFrame, key: str = "id") -> DataFrame:
    """``table`` with the columns of ``patches`` overwritten where the key matches.

    A matched patch writes its value even when it is NULL; unmatched rows keep theirs.
    """
    marked, columns = _marked_patches(patches, key)
    return _patched(table, table.join(marked, key, "left"), columns)


def update_by_key(table: DataFrame, patches: DataFrame, key: str = "id") -> tuple[DataFrame, DataFrame, DataFrame]:
    """(patched table, applied patches, refused patches with their ``reason``).

    Patches of one key that contradict each other are all refused, and so are those whose key
    names no row.  Copies of a patch are one.
    """
    marked, columns = _marked_patches(patches, key)
    joined = table.join(marked, key, "left")
    applied = joined.filter(F.col("_hit")).select(key, *[F.col(f"_new_{c}").alias(c) for c in columns]).distinct()
    rows = rows_for(table, patches, key, key).select(F.col(key).alias("_row")).distinct()
    settled = marked.select(F.col(key).alias("_settled"))
    refused = (
        patches.distinct()
        .join(settled, F.col(key).eqNullSafe(F.col("_settled")), "left")
        .join(rows, F.col(key) == F.col("_row"), "left")
        .withColumn("reason", first_reason((F.col("_row").isNull(), "no such row"), (F.col("_settled").isNull(), "contradictory")))
        .filter("reason IS NOT NULL")
        .drop("_settled", "_row")
    )
    return _patched(table, joined, columns), applied, refused


def set_departure_dates(db: Db, as_of: dt.date | str) -> Outcome:
    """Visitors ON EARTH with no departure date get run date + stay of their latest form."""
    targets = db["alien_info"].filter((F.col("alien_status_id") == ON_EARTH) & F.col("departure_date").isNull())
    dated = targets.select(F.col("id").alias("alien_info_id"), "user_id").join(latest_forms(db), "user_id", "left")
    results = dated.select(
        "alien_info_id",
        "user_id",
        "alien_form_id",
        F.date_add(_day(as_of), F.col("stay_time")).alias("departure_date"),
    )
    patches = results.filter(F.col("departure_date").isNotNull()).select(
        F.col("alien_info_id").alias("id"), "departure_date"
    )
    return Outcome(results, replaces={"alien_info": patch_rows(db["alien_info"], patches)})


def sanction_targets(db: Db, requests: DataFrame) -> DataFrame:
    """(request columns, alien_info_id) for every visitor record owning the request's form."""
    owners = db["alien_form"].select(F.col("id").alias("alien_form_id"), F.col("user_id").alias("_owner"))
    records = db["alien_info"].select(F.col("id").alias("alien_info_id"), F.col("user_id").alias("_owner"))
    return requests.join(owners, "alien_form_id").join(records, "_owner").drop("_owner")


def apply_approved_sanctions(db: Db, as_of: dt.date | str, only: DataFrame | None = None) -> Outcome:
    """Approved sanctions take effect: a warning dated ``as_of``; neutralization; or
    deportation with ``departure_date = as_of``.  When one record has several status
    effects, the latest request id wins.  ``only`` (a ``request_id`` column) limits the
    effects to those requests, such as the ones approved in the same run."""
    day = _day(as_of)
    approved = db["request"].filter(F.col("type_id").between(WARNING, DEPORTATION) & (F.col("status_id") == APPROVED))
    if only is not None:
        approved = approved.join(only.select(F.col("request_id").alias("id")).distinct(), "id", "left_semi")
    hits = sanction_targets(db, approved.select(F.col("id").alias("request_id"), "type_id", "alien_form_id"))
    effect = (
        F.when(F.col("type_id") == WARNING, "warning")
        .when(F.col("type_id") == NEUTRALIZATION, "neutralized")
        .otherwise("deported")
    )
    new_status = F.when(F.col("type_id") == NEUTRALIZATION, F.lit(NEUTRALIZED)).when(
        F.col("type_id") == DEPORTATION, F.lit(DEPORTED)
    )
    results = hits.select(
        "request_id",
        "alien_info_id",
        effect.alias("effect"),
        new_status.cast("long").alias("new_status"),
        F.when(F.col("type_id") == DEPORTATION, day).alias("departure_date"),
    )
    warning_hw = high_water_mark(db["warning"])
    warnings = allocate_ids(results.filter(F.col("effect") == "warning"), ["request_id", "alien_info_id"], warning_hw)
    warnings = conform(
        warnings.select(
            F.col("new_id").alias("id"),
            F.col("alien_info_id").alias("alien_id"),
            F.lit("WARNING").alias("name"),
            F.concat(F.lit("sanction request "), F.col("request_id").cast("string")).alias("description"),
            day.alias("warning_date"),
        ),
        "warning",
    )
    status_changes = (
        results.filter(F.col("new_status").isNotNull())
        .groupBy("alien_info_id")
        .agg(F.max(F.struct("request_id", "new_status", "departure_date")).alias("_last"))
        .select(F.col("alien_info_id").alias("id"), F.col("_last.new_status").alias("alien_status_id"), "_last")
    )
    deport = status_changes.filter(F.col("_last.departure_date").isNotNull()).select(
        "id", F.col("_last.departure_date").alias("departure_date")
    )
    records = patch_rows(db["alien_info"], status_changes.select("id", "alien_status_id"))
    records = patch_rows(records, deport)
    return Outcome(results, appends={"warning": warnings}, replaces={"alien_info": records})


# ---------------------------------------------------------------- reviewers' decisions


def approve_visits(db: Db, decisions: DataFrame) -> Outcome:
    """Apply approvals: (cmd_id, request_id, creator_id, executor_id, first_name,
    second_name, age, profession_name, city, country).

    A decision needs an existing PENDING VISIT by that creator, else it is refused.  The
    request becomes APPROVED with the executor set; the creator's lowest-id visitor
    record receives the cover identity.  An unknown profession name gives a NULL
    profession; skills are not checked and the visitor's status is unchanged.
    """
    requests = rows_for(db["request"], decisions, "request_id").select(
        F.col("id").alias("request_id"),
        F.col("creator_id").alias("_creator"),
        "type_id",
        "status_id",
        F.lit(True).alias("_known"),
    )
    records = (
        rows_for(db["alien_info"], decisions, "creator_id", "user_id")
        .groupBy(F.col("user_id").alias("creator_id"))
        .agg(F.min("id").alias("alien_info_id"))
    )
    professions = db["profession"].groupBy(F.col("name").alias("profession_name")).agg(
        F.min("id").alias("profession_id")
    )
    checked = decisions.join(requests, "request_id", "left").join(records, "creator_id", "left")
    reason = first_reason(
        (F.col("_known").isNull(), "unknown request"),
        ((F.col("type_id") != VISIT) | (F.col("status_id") != PENDING) | F.col("status_id").isNull(), "not a pending visit"),
        (F.col("_creator").isNull() | (F.col("_creator") != F.col("creator_id")), "not the creator"),
        (F.col("alien_info_id").isNull(), "no visitor record"),
    )
    decided = checked.withColumn("reason", reason)
    winners = first_per_key(decided.filter(F.col("reason").isNull()), ["request_id"]).withColumn("_first", F.lit(True))
    decided = decided.join(winners, "cmd_id", "left").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("_first").isNull(), F.lit("duplicate decision")))
    ).withColumn("accepted", F.col("reason").isNull())
    decided = stored(decided, "approvals")
    accepted = decided.filter("accepted").join(professions, "profession_name", "left")
    request_patch = accepted.select(
        F.col("request_id").alias("id"), F.lit(APPROVED).cast("long").alias("status_id"), "executor_id"
    )
    given = F.struct(
        "first_name", "second_name", F.col("age").cast("int").alias("age"), "profession_id", "city", "country"
    )
    # Of several approvals for one visitor, the last command gives the identity.
    identity = (
        accepted.groupBy(F.col("alien_info_id").alias("id"))
        .agg(F.max_by(given, "cmd_id").alias("_given"))
        .select("id", "_given.*")
    )
    results = decided.join(accepted.select("cmd_id", "profession_id"), "cmd_id", "left").select(
        "cmd_id", "request_id", "accepted", "reason", "alien_info_id", "profession_id"
    )
    return Outcome(
        results,
        replaces={
            "request": patch_rows(db["request"], request_patch),
            "alien_info": patch_rows(db["alien_info"], identity),
        },
    )


def approve_sanctions(db: Db, decisions: DataFrame, as_of: dt.date | str) -> Outcome:
    """Apply reviewers' approvals of sanctions (cmd_id, request_id, executor_id): an
    existing PENDING warning, neutralization or deportation becomes APPROVED with the
    executor set, and is then carried out as ``apply_approved_sanctions`` does.  Anything
    else is refused; a second decision on one request is refused as a duplicate."""
    requests = rows_for(db["request"], decisions, "request_id").select(
        F.col("id").alias("request_id"), "type_id", "status_id", F.lit(True).alias("_known")
    )
    checked = decisions.join(requests, "request_id", "left")
    reason = first_reason(
        (F.col("_known").isNull(), "unknown request"),
        (~F.col("type_id").between(WARNING, DEPORTATION), "not a sanction"),
        (F.col("status_id").isNull() | (F.col("status_id") != PENDING), "not pending"),
    )
    decided = checked.withColumn("reason", reason)
    winners = first_per_key(decided.filter(F.col("reason").isNull()), ["request_id"]).withColumn("_first", F.lit(True))
    decided = (
        decided.join(winners, "cmd_id", "left")
        .withColumn("reason", F.coalesce("reason", F.when(F.col("_first").isNull(), F.lit("duplicate decision"))))
        .withColumn("accepted", F.col("reason").isNull())
    )
    decided = stored(decided, "approvals")
    accepted = decided.filter("accepted")
    patch = accepted.select(F.col("request_id").alias("id"), F.lit(APPROVED).cast("long").alias("status_id"), "executor_id")
    approved_db = dict(db)
    approved_db["request"] = patch_rows(db["request"], patch)
    effects = apply_approved_sanctions(approved_db, as_of, only=accepted.select("request_id"))
    per_request = effects.results.groupBy("request_id").agg(
        F.first("effect").alias("effect"), F.count(F.lit(1)).alias("n_records")
    )
    results = decided.join(per_request, "request_id", "left").select(
        "cmd_id", "request_id", "accepted", "reason", "effect", F.coalesce("n_records", F.lit(0)).alias("n_records")
    )
    return Outcome(
        results,
        appends=effects.appends,
        replaces={"request": approved_db["request"], **effects.replaces},
    )


def reject_requests(db: Db, decisions: DataFrame) -> Outcome:
    """Apply rejections (cmd_id, request_id): an existing PENDING request becomes
    REJECTED and keeps its executor; anything else is refused."""
    requests = rows_for(db["request"], decisions, "request_id").select(F.col("id").alias("request_id"), "status_id")
    checked = decisions.join(requests, "request_id", "left")
    reason = first_reason(
        (F.col("status_id").isNull(), "not pending"),
        (F.col("status_id") != PENDING, "not pending"),
    )
    decided = checked.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    decided = stored(decided, "rejections")
    patch = decided.filter("accepted").select(
        F.col("request_id").alias("id"), F.lit(REJECTED).cast("long").alias("status_id")
    ).distinct()
    results = decided.select("cmd_id", "request_id", "accepted", "reason")
    return Outcome(results, replaces={"request": patch_rows(db["request"], patch)})


# ---------------------------------------------------------------- defaults


def apply_defaults(table: str, rows: DataFrame, as_of: dt.date | str) -> DataFrame:
    """New rows of ``table`` with omitted columns filled: agents living, warning,
    assignment and report dates set to the run date; requests PENDING even when the
    status is given as NULL."""
    day = _day(as_of)
    out = rows
    if table == "agent_info" and "is_alive" not in rows.columns:
        out = out.withColumn("is_alive", F.lit(True))
    for tbl, col in (("warning", "warning_date"), ("agent_alien", "start_date"), ("tracking_report", "report_date")):
        if table == tbl and col not in rows.columns:
            out = out.withColumn(col, day)
    if table == "request":
        status = F.col("status_id") if "status_id" in rows.columns else F.lit(None)
        out = out.withColumn("status_id", F.coalesce(status.cast("long"), F.lit(PENDING).cast("long")))
    return conform(out, table)


def issue_warnings(db: Db, submitted: DataFrame, as_of: dt.date | str) -> Outcome:
    """Insert warnings (source_id, alien_id, name, description, warning_date).

    A warning without a date gets the run date.  One for an unknown visitor, or with a name
    longer than the table allows, is refused; the others get ids above those in use, in order
    of source_id.  Results hold each submitted row as stored, with its id or its reason."""
    visitors = db["alien_info"].select(F.col("id").alias("_visitor")).distinct()
    reason = first_reason(
        (F.col("_visitor").isNull(), "unknown visitor"),
        (F.length("name") > MAX_LENGTH["warning"]["name"], "long name"),
    )
    columns = ["source_id", "alien_id", "name", "description", "warning_date"]
    judged = stored(
        submitted.withColumn("warning_date", F.coalesce("warning_date", _day(as_of)))
        .join(visitors, F.col("alien_id") == F.col("_visitor"), "left")
        .select(*columns, reason.alias("reason")),
        "judged-warnings",
    )
    accepted = allocate_ids(judged.filter("reason IS NULL"), columns, high_water_mark(db["warning"]), "id")
    refused = judged.filter("reason IS NOT NULL")
    results = accepted.unionByName(refused.withColumn("id", F.lit(None).cast("long")))
    return Outcome(
        results.select("source_id", "id", *columns[1:], "reason"),
        appends={"warning": conform(accepted, "warning")},
        rejects=refused,
    )


# ---------------------------------------------------------------- described workflows


def watched_by(db: Db, visitors: DataFrame | None = None) -> DataFrame:
    """(agent_user_id, agent_info_id, alien_info_id) for every assigned pair whose
    visitor is ON EARTH; with ``visitors`` (an ``alien_info_id`` column) only theirs."""
    assigned = db["agent_alien"]
    if visitors is not None:
        assigned = rows_for(assigned, visitors, "alien_info_id", "alien_info_id")
    pairs = assigned.select("agent_info_id", "alien_info_id").distinct()
    on_earth = db["alien_info"].filter(F.col("alien_status_id") == ON_EARTH).select(
        F.col("id").alias("alien_info_id")
    )
    agents = db["agent_info"].select(F.col("id").alias("agent_info_id"), F.col("user_id").alias("agent_user_id"))
    return pairs.join(on_earth, "alien_info_id", "left_semi").join(agents, "agent_info_id")


def file_sanctions(db: Db, filings: DataFrame) -> Outcome:
    """Sanction requests by agents (cmd_id, agent_user_id, alien_info_id, type_id) for a
    visitor they watch; each becomes a PENDING request on the visitor's latest form."""
    watch = watched_by(db, filings).select("agent_user_id", "alien_info_id").distinct().withColumn("_watch", F.lit(True))
    owners = rows_for(db["alien_info"], filings, "alien_info_id").select(F.col("id").alias("alien_info_id"), "user_id")
    checked = filings.join(watch, ["agent_user_id", "alien_info_id"], "left").join(owners, "alien_info_id", "left")
    checked = checked.join(latest_forms(db, owners).select("user_id", "alien_form_id"), "user_id", "left")
    living = (
        rows_for(db["agent_info"], filings, "agent_user_id", "user_id")
        .filter("is_alive")
        .select(F.col("user_id").alias("agent_user_id"), F.lit(True).alias("_living"))
        .distinct()
    )
    checked = checked.join(living, "agent_user_id", "left")
    reason = first_reason(
        (~F.col("type_id").between(WARNING, DEPORTATION), "not a sanction"),
        (F.col("_watch").isNull(), "not watched"),
        (F.col("_living").isNull(), "agent not alive"),
        (F.col("alien_form_id").isNull(), "no form"),
    )
    decided = checked.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    decided = stored(decided, "sanctions")
    placed = allocate_ids(decided.filter("accepted"), ["cmd_id"], high_water_mark(db["request"]), name="request_id")
    requests = conform(
        placed.select(
            F.col("request_id").alias("id"),
            F.col("agent_user_id").alias("creator_id"),
            "type_id",
            F.lit(PENDING).alias("status_id"),
            "alien_form_id",
        ),
        "request",
    )
    results = decided.join(placed.select("cmd_id", "request_id"), "cmd_id", "left").select(
        "cmd_id", "agent_user_id", "alien_info_id", "type_id", "accepted", "reason", "request_id"
    )
    return Outcome(results, appends={"request": requests})


def register_arrivals(db: Db, arrivals: DataFrame, as_of: dt.date | str) -> Outcome:
    """Arrivals (cmd_id, alien_info_id, agent_info_id): a NOT ON EARTH visitor becomes
    ON EARTH with departure = run date + latest stay, watched from ``as_of`` by a living
    agent record.  One arrival per visitor, the lowest cmd_id."""
    day = _day(as_of)
    records = rows_for(db["alien_info"], arrivals, "alien_info_id").select(
        F.col("id").alias("alien_info_id"), "user_id", "alien_status_id"
    )
    agents = rows_for(db["agent_info"], arrivals, "agent_info_id").select(
        F.col("id").alias("agent_info_id"), F.col("is_alive").alias("_alive")
    )
    checked = (
        arrivals.join(records, "alien_info_id", "left")
        .join(agents, "agent_info_id", "left")
        .join(latest_forms(db, records).select("user_id", "stay_time"), "user_id", "left")
    )
    reason = first_reason(
        (F.col("user_id").isNull(), "unknown visitor"),
        (F.col("alien_status_id") != NOT_ON_EARTH, "not arriving"),
        (F.col("_alive").isNull(), "unknown agent"),
        (~F.col("_alive"), "dead agent"),
        (F.col("stay_time").isNull(), "no form"),
    )
    decided = checked.withColumn("reason", reason)
    winners = first_per_key(decided.filter(F.col("reason").isNull()), ["alien_info_id"]).withColumn(
        "_first", F.lit(True)
    )
    decided = decided.join(winners, "cmd_id", "left").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("_first").isNull(), F.lit("duplicate arrival")))
    ).withColumn("accepted", F.col("reason").isNull())
    decided = stored(decided, "arrivals")
    accepted = decided.filter("accepted").withColumn("departure_date", F.date_add(day, F.col("stay_time")))
    placed = allocate_ids(accepted, ["cmd_id"], high_water_mark(db["agent_alien"]), name="agent_alien_id")
    assignments = conform(
        placed.select(F.col("agent_alien_id").alias("id"), "alien_info_id", "agent_info_id", day.alias("start_date")),
        "agent_alien",
    )
    patch = accepted.select(
        F.col("alien_info_id").alias("id"), F.lit(ON_EARTH).cast("long").alias("alien_status_id"), "departure_date"
    )
    results = decided.join(placed.select("cmd_id", "departure_date", "agent_alien_id"), "cmd_id", "left").select(
        "cmd_id", "alien_info_id", "agent_info_id", "accepted", "reason", "departure_date", "agent_alien_id"
    )
    return Outcome(
        results,
        appends={"agent_alien": assignments},
        replaces={"alien_info": patch_rows(db["alien_info"], patch)},
    )
