"""Jobs that write: registrations, intake, status changes, purges, refreshes, exports.

Each job reads the snapshot at ``path``, runs its workflow over all of it, writes the
new tables, results and rejects into a fresh output folder (see
``casebook.session.output_dir``), and returns the written results read back, so the
returned DataFrame is exactly what was stored.  Tables that a job stores on its way are
deleted when it ends.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.operators import cascade, insertion, rules, settlement, skills, watching, workflows
from casebook.operators.requests import visit_details
from casebook.schema import TABLES
from casebook.session import measured_broadcasts, output_dir, passing_tables
from casebook.sources import sinks
from casebook.sources.registry import Registry
from casebook.sources.relational import from_dump

AS_OF = dt.date(2024, 6, 15)


def store_outcome(spark: SparkSession, job: str, outcome: workflows.Outcome, partitioning=None) -> DataFrame:
    """Write a workflow's results, rejects and tables into a fresh folder for ``job``
    and return the stored results."""
    folder = output_dir(spark, job)
    paths = sinks.write_outcome(outcome, folder, partitioning)
    return spark.read.parquet(paths["results"])


@passing_tables()
def register_users(spark: SparkSession, path: str, commands: DataFrame) -> DataFrame:
    """Apply registration commands (cmd_id, username, passw_hash, alien) to an empty
    registry and store the new accounts and grants."""
    return store_outcome(spark, "register_users", workflows.register_users(commands))


@passing_tables()
def register_agents(spark: SparkSession, path: str, commands: DataFrame, replay: bool = False) -> DataFrame:
    """Register agents from commands (cmd_id, username, passw_hash), each with the next
    free nickname of the snapshot at ``path``."""
    db = Registry(spark, path)
    return store_outcome(spark, "register_agents", workflows.register_agents(commands, db, replay))


@passing_tables()
def register_aliens(spark: SparkSession, path: str, commands: DataFrame, replay: bool = False) -> DataFrame:
    """Register visitors from commands (cmd_id, username, passw_hash), each with a NOT ON
    EARTH record, above the snapshot's ids."""
    db = Registry(spark, path)
    return store_outcome(spark, "register_aliens", workflows.register_aliens(commands, db, replay))


@passing_tables()
def ingest_applications(spark: SparkSession, path: str) -> DataFrame:
    """Treat every stored form as a submitted application, in id order."""
    db = Registry(spark, path)
    return store_outcome(spark, "ingest_applications", workflows.ingest_applications(db))


@passing_tables()
def ingest_reports(spark: SparkSession, path: str) -> DataFrame:
    """Validate every delivered report; accepted reports are stored by report date."""
    db = Registry(spark, path)
    return store_outcome(
        spark,
        "ingest_reports",
        workflows.ingest_reports(db),
        partitioning={"tracking_report": ["report_date"]},
    )


@passing_tables()
def issue_warnings(spark: SparkSession, path: str, submitted: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Add submitted warnings to the warning table of the snapshot at ``path``.

    The snapshot itself is only read: the table is written to the job's folder with its
    earlier rows as they are and the new ones appended, beside the refused rows."""
    db = Registry(spark, path)
    outcome = workflows.issue_warnings(db, submitted, as_of)
    folder = output_dir(spark, "issue_warnings")
    sinks.append_rows(db["warning"], folder, "warning")
    sinks.append_rows(outcome.appends["warning"], folder, "warning")
    sinks.write_parquet(outcome.rejects, f"{folder}/rejects.parquet")
    return spark.read.parquet(sinks.write_parquet(outcome.results, f"{folder}/results.parquet"))


@passing_tables()
def insert_cases(
    spark: SparkSession,
    path: str,
    watches: DataFrame,
    reports: DataFrame,
    requests: DataFrame,
    as_of: dt.date = AS_OF,
) -> DataFrame:
    """Add new watch assignments, their reports and requests to the tables of the snapshot at
    ``path``, which is only read: the job's folder gets each table with its earlier rows as they
    are and the new ones, beside the refused rows.

    Returns what became of each row; a stored report comes with its assignment's new id."""
    db = Registry(spark, path)
    folder = output_dir(spark, "insert_cases")
    results = None
    for table, outcome in insertion.insert_cases(db, watches, reports, requests, as_of).items():
        sinks.append_rows(db[table].unionByName(outcome.appends[table]), folder, table)
        sinks.write_parquet(outcome.rejects, f"{folder}/rejects/{table}.parquet")
        found = outcome.results.withColumn("table_name", F.lit(table))
        results = found if results is None else results.unionByName(found, allowMissingColumns=True)
    results = results.select("table_name", "source_id", "id", "agent_alien_id", "reason")
    return spark.read.parquet(sinks.write_parquet(results, f"{folder}/results.parquet"))


@passing_tables()
def set_departure_dates(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    db = Registry(spark, path)
    return store_outcome(spark, "set_departure_dates", workflows.set_departure_dates(db, as_of))


@passing_tables()
def apply_approved_sanctions(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    db = Registry(spark, path)
    return store_outcome(spark, "apply_approved_sanctions", workflows.apply_approved_sanctions(db, as_of))


@passing_tables()
def settle_requests(spark: SparkSession, path: str) -> DataFrame:
    """Work off the ``decision`` table of the snapshot at ``path``: store requests and visitor
    records as they are afterwards, new warnings and refused decisions, and return the records
    acted on."""
    decisions = spark.read.parquet(f"{path}/decision.parquet")
    return store_outcome(spark, "settle_requests", settlement.settle_requests(Registry(spark, path), decisions))


@passing_tables()
def assign_watchers(spark: SparkSession, path: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Give every unwatched visitor on Earth a watcher; the snapshot is only read.

    The job's folder gets the assignment table with its earlier rows and the new ones."""
    db = Registry(spark, path)
    outcome = watching.assign_watchers(db, as_of)
    folder = output_dir(spark, "assign_watchers")
    sinks.append_rows(db["agent_alien"], folder, "agent_alien")
    sinks.append_rows(outcome.appends["agent_alien"], folder, "agent_alien")
    return spark.read.parquet(sinks.write_parquet(outcome.results, f"{folder}/results.parquet"))


@passing_tables()
def attach_form_skills(spark: SparkSession, path: str) -> DataFrame:
    """Write the form-skill link table for every form and return it."""
    db = Registry(spark, path)
    links = skills.attach_form_skills(db)
    folder = output_dir(spark, "attach_form_skills")
    return spark.read.parquet(sinks.write_parquet(links, f"{folder}/skill_in_alien_form.parquet"))


def _write_remaining(deletion: cascade.Deletion, folder: str) -> None:
    for name, table in deletion.tables.items():
        sinks.write_parquet(
            table, f"{folder}/tables/{name}.parquet", sinks.PARTITIONING.get(name), sinks.SORTING.get(name)
        )


@passing_tables()
def delete_on_order(spark: SparkSession, path: str) -> DataFrame:
    """Carry out the deletion orders of the snapshot at ``path``.

    A row of its ``deletion`` table names rows of any tables by id.  Every table is written
    without what was deleted, and the deleted and changed rows are returned."""
    db = Registry(spark, path)
    orders = spark.read.parquet(f"{path}/deletion.parquet")
    named = {"app_user": "user_id", "user_roles": "user_role_id"}
    ids = {t: F.col(named.get(t, f"{t}_id")) for t in TABLES}
    deletion = cascade.delete_rows(
        db, {t: orders.filter(column.isNotNull()).select(column.alias("id")) for t, column in ids.items()}
    )
    folder = output_dir(spark, "delete_on_order")
    _write_remaining(deletion, folder)
    return spark.read.parquet(sinks.write_parquet(deletion.changes(), f"{folder}/changes.parquet"))


@passing_tables()
def purge_accounts_without_roles(spark: SparkSession, path: str) -> DataFrame:
    """Delete accounts with no role grant and everything depending on them; write every
    table without the deleted rows and return the affected rows."""
    db = Registry(spark, path)
    deletion = cascade.purge_accounts_without_roles(db)
    folder = output_dir(spark, "purge_accounts_without_roles")
    _write_remaining(deletion, folder)
    return spark.read.parquet(sinks.write_parquet(deletion.affected(), f"{folder}/affected.parquet"))


@passing_tables()
def quarantine_tables(spark: SparkSession, path: str) -> DataFrame:
    """Split every table into valid rows and rejected rows with all their reasons."""
    db = Registry(spark, path)
    folder = output_dir(spark, "quarantine_tables")
    with measured_broadcasts(spark):
        violations = rules.audit_all_rules(db).checkpoint(eager=True)
        rejected = rules.rejected_rows(db, violations)
        rejected_path = sinks.write_parquet(rejected, f"{folder}/rejected_rows.parquet")
        rejected = spark.read.parquet(rejected_path)
        for name in TABLES:
            valid, bad = rules.split_table(db, name, rejected)
            sinks.write_parquet(valid, f"{folder}/valid/{name}.parquet")
            sinks.write_parquet(bad, f"{folder}/rejected/{name}.parquet")
    return rejected


@passing_tables()
def import_old_registry(spark: SparkSession, path: str) -> DataFrame:
    """Bring the ``old_registry`` dump of the snapshot at ``path`` into this registry's layout:
    store its visitor records and its professions, and return the records."""
    professions = Registry(spark, path)["profession"]
    tables = from_dump(spark.read.parquet(f"{path}/old_registry.parquet"), professions)
    folder = output_dir(spark, "import_old_registry")
    paths = {name: sinks.append_rows(rows, folder, name) for name, rows in tables.items()}
    return spark.read.parquet(paths["alien_info"])


@passing_tables()
def replace_tables(spark: SparkSession, path: str) -> DataFrame:
    """Refresh a stored registry from the snapshot at ``path`` into a new location."""
    db = Registry(spark, path)
    return sinks.replace_tables(spark, db, output_dir(spark, "replace_tables"))


EXPORT_COLUMNS = [
    "request_id",
    "creator_id",
    "date",
    "alien_form_id",
    "planet_name",
    "visit_purpose",
    "stay_time",
    "skills",
]


@passing_tables()
def export_visit_details(spark: SparkSession, path: str) -> DataFrame:
    """Write pending visit details as JSON lines and return the rows read back."""
    db = Registry(spark, path)
    rows = visit_details(db, with_photo=True)
    folder = sinks.export_json(rows, f"{output_dir(spark, 'export_visit_details')}/visit_details.json")
    return sinks.read_json(spark, folder, rows.schema).select(*EXPORT_COLUMNS)
