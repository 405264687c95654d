"""Data-quality rules: every violating row, for audits and for quarantine.

A database constraint or trigger rejects one row at a time.  Here each rule is a
set-at-a-time query returning ``(rule, table_name, row_id, column_name)`` for every row
that breaks it.  A predicate that evaluates to NULL is no violation, as with SQL checks.

Most rules test one row at a time, with what is known of the rows it refers to.  They are
listed in ``row_tests`` and run together: a table is read once, joined once with each kind of
``facts`` that the tests at hand need, and every failing test gives a row.  Facts have one row for
each key, so a join never multiplies rows, and joins on the same column share a shuffle.  Rules
about several rows of a table (unique keys, one pending visit, living nicknames) are queries of
their own.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.functions.columns import within
from casebook.schema import (
    AGENT,
    ALIEN,
    ARRAY_KEYS,
    CODE_COLUMNS,
    DEPORTATION,
    FOREIGN_KEYS,
    MAX_LENGTH,
    NOT_ON_EARTH,
    ON_EARTH,
    PENDING,
    REQUIRED,
    TABLES,
    UNIQUE,
    VISIT,
    WARNING,
)

COLUMNS = ["rule", "table_name", "row_id", "column_name"]

Db = Mapping[str, DataFrame]


class RowTest(NamedTuple):
    """A row fails if the SQL condition is true; ``facts`` names what it needs to know besides."""

    rule: str
    column: str
    fails: str
    facts: tuple[str, ...] = ()


def row_tests(table: str) -> list[RowTest]:
    """All rules that test rows of ``table`` one at a time."""
    tests = [RowTest("check_not_null", c, f"{c} IS NULL") for c in REQUIRED.get(table, ())]
    tests += [RowTest("check_length", c, f"length({c}) > {n}") for c, n in MAX_LENGTH.get(table, {}).items()]
    for fk in FOREIGN_KEYS:
        if fk.table == table:
            fact = f"{fk.column}_parent"
            tests.append(RowTest("check_foreign_keys", fk.column, f"{fk.column} IS NOT NULL AND {fact} IS NULL", (fact,)))
    for column, codes in CODE_COLUMNS.get(table, {}).items():
        tests.append(RowTest("check_foreign_keys", column, f"{column} NOT IN ({', '.join(map(str, codes))})"))
    sanction = f"type_id BETWEEN {WARNING} AND {DEPORTATION}"
    lacks = lambda column, role: f"NOT coalesce({column}_roles.{role}, false)"
    own = {
        "alien_info": [
            RowTest("check_range", "age", "age < 0"),
            RowTest("check_alien_role", "user_id", lacks("user_id", "alien"), ("user_id_roles",)),
        ],
        "alien_form": [RowTest("check_alien_role", "user_id", lacks("user_id", "alien"), ("user_id_roles",))],
        "agent_info": [RowTest("check_agent_role", "user_id", lacks("user_id", "agent"), ("user_id_roles",))],
        "agent_alien": [
            RowTest("check_assignment_dates", "end_date", "start_date > end_date"),
            RowTest("check_watcher_alive", "agent_info_id", "agent_info_id_dead IS NOT NULL", ("agent_info_id_dead",)),
        ],
        "tracking_report": [
            RowTest("check_range", "behavior", "behavior NOT BETWEEN 0 AND 10"),
            RowTest("check_report_period", "report_date", "outside IS NOT NULL", ("outside",)),
        ],
        "request": [
            RowTest(
                "check_request_roles",
                "creator_id",
                f"creator_id IS NOT NULL AND (type_id = {VISIT} AND {lacks('creator_id', 'alien')} "
                f"OR {sanction} AND {lacks('creator_id', 'agent')})",
                ("creator_id_roles",),
            ),
            RowTest(
                "check_request_roles",
                "executor_id",
                f"executor_id IS NOT NULL AND {lacks('executor_id', 'agent')}",
                ("executor_id_roles",),
            ),
            *(
                RowTest("check_parties_alive", c, f"{c}_gone IS NOT NULL", (f"{c}_gone",))
                for c in ("creator_id", "executor_id")
            ),
            RowTest(
                "check_type_against_status",
                "type_id",
                f"status_id = {PENDING} AND (type_id = {VISIT} AND target.not_away OR {sanction} AND target.not_here)",
                ("target",),
            ),
            RowTest("check_form_owner", "creator_id", f"type_id = {VISIT} AND creator_id <> owner", ("owner",)),
        ],
    }
    return tests + own.get(table, [])


def role_flags(db: Db) -> DataFrame:
    """Per user id: whether any grant gives AGENT, ALIEN."""
    return (
        db["user_roles"]
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max(F.col("role_id") == AGENT).alias("agent"), F.max(F.col("role_id") == ALIEN).alias("alien"))
    )


def dead_agents(db: Db) -> DataFrame:
    """User ids with agent records, none of them living."""
    return (
        db["agent_info"]
        .filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max(F.coalesce("is_alive", F.lit(False))).alias("_alive"))
        .filter(~F.col("_alive"))
        .select("user_id")
    )


def days_outside(db: Db) -> DataFrame:
    """(agent_alien_id, report_date) pairs that fall outside an existing assignment.

    Reports are first reduced to distinct (assignment, day) pairs, so an assignment with
    a huge number of reports contributes one row per day to the join.
    """
    pairs = db["tracking_report"].select("agent_alien_id", "report_date").distinct()
    periods = db["agent_alien"].select(F.col("id").alias("agent_alien_id"), "start_date", "end_date")
    outside = pairs.join(periods, "agent_alien_id").filter(~within("report_date", "start_date", "end_date"))
    return outside.select("agent_alien_id", "report_date").distinct()


def target_flags(db: Db) -> DataFrame:
    """Per form: whether a visitor record of its owner is not away from, or not on, Earth."""
    records = db["alien_info"].groupBy("user_id").agg(
        F.max(F.col("alien_status_id") != NOT_ON_EARTH).alias("not_away"),
        F.max(F.col("alien_status_id") != ON_EARTH).alias("not_here"),
    )
    return db["alien_form"].select("id", "user_id").join(records, "user_id").select("id", "not_away", "not_here")


def facts(db: Db, table: str, name: str) -> tuple[list[str], DataFrame]:
    """The columns of ``table`` on which facts are joined, and the facts: the key columns, distinct,
    and a column ``name``, NULL for rows that have no such facts."""
    known = F.lit(True).alias(name)
    if name == "outside":
        keys = ["agent_alien_id", "report_date"]
        return keys, days_outside(db).select(*keys, known)
    if name == "target":
        return ["alien_form_id"], target_flags(db).select(
            F.col("id").alias("alien_form_id"), F.struct("not_away", "not_here").alias(name)
        )
    if name == "owner":
        return ["alien_form_id"], db["alien_form"].select(F.col("id").alias("alien_form_id"), F.col("user_id").alias(name))
    column, kind = name.rsplit("_", 1)
    if kind == "roles":
        found = role_flags(db).select(F.col("user_id").alias(column), F.struct("agent", "alien").alias(name))
    elif kind == "gone":
        found = dead_agents(db).select(F.col("user_id").alias(column), known)
    elif kind == "dead":
        found = db["agent_info"].filter(~F.col("is_alive")).select(F.col("id").alias(column)).distinct().select(column, known)
    else:
        (parent,) = {fk.parent for fk in FOREIGN_KEYS if (fk.table, fk.column) == (table, column)}
        found = db[parent].select(F.col("id").alias(column)).distinct().select(column, known)
    return [column], found


def _emit(df: DataFrame, rule: str, table: str, column: str) -> DataFrame:
    return df.select(
        F.lit(rule).alias("rule"), F.lit(table).alias("table_name"), F.col("id").cast("long").alias("row_id"), F.lit(column).alias("column_name")
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def failing_rows(db: Db, table: str, rules: Collection[str] | None = None) -> DataFrame | None:
    """Violations by rows of ``table`` of the rules that test one row at a time (or only of
    ``rules``), from one scan of it.  None if no such rule looks at the table.

    Copies of a report share their id and are listed once.
    """
    tests = [test for test in row_tests(table) if rules is None or test.rule in rules]
    if not tests:
        return None
    rows = db[table]
    for name in sorted({name for test in tests for name in test.facts}):
        keys, found = facts(db, table, name)
        rows = rows.join(found, keys, "left")
    failed = F.array(
        *(F.when(F.expr(t.fails), F.struct(F.lit(t.rule).alias("rule"), F.lit(t.column).alias("column"))) for t in tests)
    )
    found = rows.select("id", F.explode(F.filter(failed, lambda x: x.isNotNull())).alias("_f")).select(
        F.col("_f.rule").alias("rule"),
        F.lit(table).alias("table_name"),
        F.col("id").cast("long").alias("row_id"),
        F.col("_f.column").alias("column_name"),
    )
    return found.distinct() if table == "tracking_report" else found


def _row_rule(rule: str, doc: str) -> Callable[[Db], DataFrame]:
    def check(db: Db) -> DataFrame:
        return _union([found for table in TABLES if (found := failing_rows(db, table, {rule})) is not None])

    check.__name__, check.__doc__ = rule, doc
    return check


check_not_null = _row_rule("check_not_null", "Required columns that are NULL.")
check_length = _row_rule("check_length", "Texts longer than their column allows.")
check_range = _row_rule("check_range", "Negative ages, and scores outside 0 to 10.")
check_request_roles = _row_rule("check_request_roles", "Requests whose creator or executor lacks the role that the type demands.")
check_agent_role = _row_rule("check_agent_role", "Agent records of accounts without the AGENT role.")
check_alien_role = _row_rule("check_alien_role", "Visitor records and forms of accounts without the ALIEN role.")
check_assignment_dates = _row_rule("check_assignment_dates", "Assignments that end before they start.")
check_watcher_alive = _row_rule("check_watcher_alive", "Assignments held by a dead agent record.")
check_report_period = _row_rule("check_report_period", "Reports dated outside their assignment.")
check_parties_alive = _row_rule("check_parties_alive", "Requests created or executed by a dead agent.")
check_type_against_status = _row_rule("check_type_against_status", "Pending requests whose type does not fit the visitor's status.")
check_form_owner = _row_rule("check_form_owner", "Visit requests created by someone else than the form's owner.")


def check_unique(db: Db) -> DataFrame:
    """Rows sharing their id, or a unique key, with another row.  A key holding a NULL
    never collides.  Duplicate keys are found by aggregation (partial on the map side),
    then the rows holding them by a semi-join."""
    parts = []
    for table in TABLES:
        repeated = db[table].groupBy("id").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
        parts.append(_emit(repeated, "check_unique", table, "id"))
    for table, keys in UNIQUE.items():
        for key in keys:
            present = db[table]
            for col in key:
                present = present.filter(F.col(col).isNotNull())
            repeated = present.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
            rows = present.join(repeated, list(key), "left_semi").select("id").distinct()
            parts.append(_emit(rows, "check_unique", table, ",".join(key)))
    return _union(parts)


def missing_array_parents(db: Db) -> DataFrame:
    """Rows with an array of keys of which one or more name no parent row."""
    parts = []
    for fk in ARRAY_KEYS:
        named = db[fk.table].select("id", F.explode(fk.column).alias("_parent")).filter("_parent IS NOT NULL")
        lost = named.join(db[fk.parent].select(F.col("id").alias("_parent")), "_parent", "left_anti")
        parts.append(_emit(lost.select("id").distinct(), "check_foreign_keys", fk.table, fk.column))
    return _union(parts)


def check_foreign_keys(db: Db) -> DataFrame:
    """References that name no parent row, and codes outside their list."""
    return _row_rule("check_foreign_keys", "")(db).unionByName(missing_array_parents(db))


def check_one_pending_visit(db: Db) -> DataFrame:
    """Pending visits beyond each creator's first (lowest id)."""
    pending = db["request"].filter(
        (F.col("type_id") == VISIT) & (F.col("status_id") == PENDING) & F.col("creator_id").isNotNull()
    )
    firsts = pending.groupBy("creator_id").agg(F.min("id").alias("id"))
    rows = pending.join(firsts, "id", "left_anti")
    return _emit(rows, "check_one_pending_visit", "request", "creator_id")


def check_living_nicknames(db: Db) -> DataFrame:
    living = db["agent_info"].filter(F.col("is_alive") & F.col("nickname").isNotNull())
    shared = living.groupBy("nickname").agg(F.countDistinct("id").alias("_n")).filter("_n > 1").drop("_n")
    rows = living.join(shared, "nickname", "left_semi")
    return _emit(rows, "check_living_nicknames", "agent_info", "nickname")


RULES: dict[str, Callable[[Db], DataFrame]] = {
    "check_not_null": check_not_null,
    "check_length": check_length,
    "check_range": check_range,
    "check_unique": check_unique,
    "check_foreign_keys": check_foreign_keys,
    "check_request_roles": check_request_roles,
    "check_agent_role": check_agent_role,
    "check_alien_role": check_alien_role,
    "check_assignment_dates": check_assignment_dates,
    "check_report_period": check_report_period,
    "check_one_pending_visit": check_one_pending_visit,
    "check_living_nicknames": check_living_nicknames,
    "check_watcher_alive": check_watcher_alive,
    "check_parties_alive": check_parties_alive,
    "check_type_against_status": check_type_against_status,
    "check_form_owner": check_form_owner,
}


def audit_all_rules(db: Db) -> DataFrame:
    """Every violation of every rule, each once, with all rules that test single rows of a
    table run in one scan of it."""
    rows = [found for table in TABLES if (found := failing_rows(db, table)) is not None]
    sets = [missing_array_parents, check_unique, check_one_pending_visit, check_living_nicknames]
    return _union(rows + [rule(db) for rule in sets])


def rejected_rows(db: Db, violations: DataFrame | None = None) -> DataFrame:
    """(table_name, row_id, reasons): the sorted distinct rules each failing row broke."""
    if violations is None:
        violations = audit_all_rules(db)
    return violations.groupBy("table_name", "row_id").agg(F.sort_array(F.collect_set("rule")).alias("reasons"))


def split_table(db: Db, table: str, rejected: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``table`` as (valid rows, rejected rows with their reasons); report copies once."""
    rows = db[table].dropDuplicates(["id"]) if table == "tracking_report" else db[table]
    reasons = rejected.filter(F.col("table_name") == table).select(F.col("row_id").alias("id"), "reasons")
    valid = rows.join(reasons, "id", "left_anti")
    bad = rows.join(reasons, "id")
    return valid, bad
