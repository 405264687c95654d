"""Structured Streaming jobs: report intake, daily coverage and application intake.

All three read an unbounded feed (see ``feed``) and by default keep no watermark: a
report or form is judged by the same rule however late it arrives.  Daily coverage can
instead bound its state with a watermark and leave what arrives later to a batch recount
of the settled days (``settle_coverage``).  Exactly-once results come from two
places: copies are removed by ``dropDuplicates`` on the id, whose state lives in the
query's checkpoint, and every micro-batch writes its outputs through
``casebook.streaming.sinks``, which replaces a replayed batch instead of adding to it.
A query restarted from its checkpoint therefore continues without loss or duplicates.

Adaptive execution is off inside a stream, so nothing splits a hot key there: reports are
brought down to one row per assignment and day before they are joined.

Tables that a micro-batch stores on its way are deleted when its outputs are written, and no
batch reads what earlier ones wrote, so a stream runs as fast and as lean after a year as at
first.

Stateful operators keep their keys in RocksDB when the session names no other state
store, so state larger than memory spills to local disk and is snapshotted to the
checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from casebook.functions.columns import within
from casebook.operators.keys import high_water_mark
from casebook.operators.workflows import application_checks, conform, first_reason, take_applications
from casebook.schema import SCHEMAS
from casebook.session import passing_tables, path_exists, stored
from casebook.sources.sinks import PARTITIONING
from casebook.streaming import sinks

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

Db = Mapping[str, DataFrame]


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider."""
    current = spark.conf.get(STATE_STORE_CONF, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_STATE_STORE)


def feed(spark: SparkSession, table: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A registry table arriving as Parquet files in ``folder``, read as a stream with
    its declared schema.  ``max_files_per_trigger`` bounds each micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _start(df: DataFrame, handler, checkpoint: str, name: str, output_mode: str = "append", trigger: dict | None = None) -> StreamingQuery:
    writer = df.writeStream.queryName(name).outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.foreachBatch(passing_tables()(handler)).start()


# ---------------------------------------------------------------- reports

REPORT_TABLE = "tracking_report.parquet"


def judge_reports(reports: DataFrame, agent_alien: DataFrame) -> DataFrame:
    """``reports`` with ``reason`` (NULL when accepted): no assignment, score out of range,
    or dated outside its assignment (both ends allowed, open end).

    Distinct (assignment, day) pairs are judged, then the reports by both keys, so an
    assignment with very many reports is spread over its days."""
    periods = agent_alien.select(F.col("id").alias("agent_alien_id"), "start_date", "end_date")
    days = (
        reports.select("agent_alien_id", "report_date")
        .distinct()
        .join(periods, "agent_alien_id")
        .select(
            F.col("agent_alien_id").alias("_assignment"),
            F.col("report_date").alias("_day"),
            within("report_date", "start_date", "end_date").alias("_within"),
        )
        .dropDuplicates(["_assignment", "_day"])
    )
    same_day = F.col("agent_alien_id").eqNullSafe(F.col("_assignment")) & F.col("report_date").eqNullSafe(F.col("_day"))
    reason = first_reason(
        (F.col("_assignment").isNull(), "no assignment"),
        (F.col("behavior").isNull() | ~F.col("behavior").between(0, 10), "score out of range"),
        (~F.col("_within"), "outside assignment"),
    )
    return reports.join(days, same_day, "left").withColumn("reason", reason).drop("_assignment", "_day", "_within")


def start_report_intake(
    reports: DataFrame, db: Db, sink: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Accept delivered reports as they stream in: accepted reports are added whole, by
    report date, to the report table ``<sink>/tracking_report.parquet`` and rejected ones,
    with their reason, to ``<sink>/rejected``."""
    use_rocksdb_state(reports.sparkSession)

    def handle(batch: DataFrame, batch_id: int) -> None:
        judged = stored(judge_reports(stored(batch, "report-batch"), db["agent_alien"]), "judged-reports")
        accepted = conform(judged.filter(F.col("reason").isNull()), "tracking_report")
        sinks.write_batch(accepted, sink, REPORT_TABLE, batch_id, PARTITIONING["tracking_report"])
        sinks.write_batch(judged.filter(F.col("reason").isNotNull()), sink, "rejected", batch_id)

    return _start(reports.dropDuplicates(["id"]), handle, checkpoint, "report_intake", trigger=trigger)


def accepted_reports(spark: SparkSession, sink: str) -> DataFrame:
    """The report table that ``start_report_intake`` has filled so far."""
    return sinks.read_output(spark, sink, REPORT_TABLE, SCHEMAS["tracking_report"]).drop(sinks.BATCH)


# ---------------------------------------------------------------- daily coverage

COVERAGE = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("agent_alien_id", T.LongType()),
        T.StructField("agent_info_id", T.LongType()),
        T.StructField("alien_info_id", T.LongType()),
        T.StructField("n_reports", T.LongType()),
    ]
)


def coverage_counts(reports: DataFrame, lateness: str | None = None) -> DataFrame:
    """Per (day, assignment): distinct reports filed; scores are not checked.

    Works on a stream or a stored table.  With ``lateness`` (say ``"3 days"``) a stream
    keeps state only for days within that much of the latest report date seen: copies
    are dropped within the watermark and days are counted in one-day tumbling windows,
    so state no longer grows with the whole history.  Reports later than that are left
    to ``settle_coverage``.
    """
    if lateness is None:
        return (
            reports.dropDuplicates(["id"])
            .groupBy(F.col("report_date").alias("day"), "agent_alien_id")
            .agg(F.count(F.lit(1)).alias("n_reports"))
        )
    events = reports.withColumn("event_time", F.col("report_date").cast("timestamp")).withWatermark(
        "event_time", lateness
    )
    return (
        events.dropDuplicatesWithinWatermark(["id"])
        .groupBy(F.window("event_time", "1 day").alias("w"), "agent_alien_id")
        .agg(F.count(F.lit(1)).alias("n_reports"))
        .select(F.to_date(F.col("w.start")).alias("day"), "agent_alien_id", "n_reports")
    )


def with_pairs(counts: DataFrame, agent_alien: DataFrame) -> DataFrame:
    """``counts`` with the agent and visitor of each assignment; unknown ones are left out."""
    pairs = agent_alien.select(F.col("id").alias("agent_alien_id"), "agent_info_id", "alien_info_id")
    return counts.join(pairs, "agent_alien_id").select(*COVERAGE.names)


def start_daily_coverage(
    reports: DataFrame,
    db: Db,
    sink: str,
    checkpoint: str,
    trigger: dict | None = None,
    lateness: str | None = None,
) -> StreamingQuery:
    """Keep per-day coverage current.  Each micro-batch writes the rows whose count
    changed (update mode), late reports included, to ``<sink>/updates``."""
    use_rocksdb_state(reports.sparkSession)
    counts = coverage_counts(reports, lateness)

    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(with_pairs(batch, db["agent_alien"]), sink, "updates", batch_id)

    return _start(counts, handle, checkpoint, "daily_coverage", output_mode="update", trigger=trigger)


SETTLED = T.StructType(list(COVERAGE.fields) + [T.StructField("through", T.DateType())])


def settle_coverage(spark: SparkSession, db: Db, sink: str, through) -> None:
    """Recount every day up to ``through`` from the stored reports and keep it as the
    settled part of the coverage: the batch twin of the stream, which recovers reports
    that arrived after the stream's watermark had passed their day."""
    day = F.lit(through).cast("date")
    counts = coverage_counts(db["tracking_report"]).filter(F.col("day") <= day)
    with_pairs(counts, db["agent_alien"]).withColumn("through", day).write.mode("overwrite").parquet(f"{sink.rstrip('/')}/settled")


def current_coverage(spark: SparkSession, sink: str) -> DataFrame:
    """Distinct reports of every (day, agent, visitor): settled days from the batch
    recount, later days from the last stream batch that updated each assignment."""
    updates = sinks.read_output(spark, sink, "updates", COVERAGE)
    counts = updates.groupBy("day", "agent_alien_id", "agent_info_id", "alien_info_id").agg(
        F.max_by("n_reports", sinks.BATCH).alias("n_reports")
    )
    settled_path = f"{sink.rstrip('/')}/settled"
    if path_exists(spark, settled_path):
        settled = spark.read.schema(SETTLED).parquet(settled_path)
        through = settled.agg(F.max("through")).first()[0]
        recent = counts if through is None else counts.filter(F.col("day") > F.lit(through))
        counts = settled.drop("through").unionByName(recent)
    return counts.groupBy("day", "agent_info_id", "alien_info_id").agg(F.sum("n_reports").alias("n_reports"))


def watermark_day(query: StreamingQuery):
    """The day of the query's current event-time watermark, or None before it has one."""
    progress = query.lastProgress or {}
    mark = (progress.get("eventTime") or {}).get("watermark")
    if not mark or mark.startswith("1970-01-01"):
        return None
    return mark[:10]


# ---------------------------------------------------------------- applications

ACCEPTED_FORM = T.StructType(
    [
        T.StructField("form_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("planet_name", T.StringType()),
        T.StructField("skills", T.ArrayType(T.StringType())),
    ]
)
LAST_REQUEST = T.StructType([T.StructField("last_request", T.LongType())])


def with_first_applications(forms: DataFrame, db: Db) -> DataFrame:
    """A stream's forms with the first reason they fail on their own, and, as rows with only
    ``user_id`` and ``_first``, when each applicant's first valid form arrived and its id.

    The first forms are a running aggregate, one small state row for each applicant.  All rows
    of a micro-batch arrive at one time, which stays the same if the batch is replayed.
    """
    judged = application_checks(forms.withColumn("_arrived", F.current_timestamp()), db)
    valid = judged.filter(F.col("reason").isNull())
    first = valid.groupBy("user_id").agg(F.min(F.struct("_arrived", "id")).alias("_first"))
    return judged.unionByName(first, allowMissingColumns=True)


def start_application_intake(
    forms: DataFrame, db: Db, sink: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Accept applications in micro-batches under the one-pending-visit rule, held
    across batches: a user whose form was accepted in an earlier batch is refused, and
    within a batch the user's lowest valid form id wins.

    Each batch writes its decisions (``accepted``), the accepted forms and their skill
    links (``alien_form``, ``skill_in_alien_form``), a PENDING VISIT request for each
    (``requests``), rejected forms with their reason, and the last request id it used,
    above which the next batch numbers its own."""
    spark = forms.sparkSession
    use_rocksdb_state(spark)
    highest_stored = high_water_mark(db["request"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        last_request = highest_stored
        if batch_id:
            used = sinks.read_batch(spark, sink, "last_request", LAST_REQUEST, batch_id - 1)
            last_request = max(last_request, high_water_mark(used, "last_request"))
        batch = stored(batch, "application-batch")
        firsts = batch.filter("_first IS NOT NULL").select("user_id", "_first")
        won = (F.col("_first._arrived") == F.col("_arrived")) & (F.col("_first.id") == F.col("id"))
        decided = (
            batch.filter("_first IS NULL").drop("_first").dropDuplicates(["id"]).join(firsts, "user_id", "left")
            .withColumn("reason", F.coalesce("reason", F.when(won, None).otherwise("pending visit")))
            .withColumn("accepted", F.col("reason").isNull())
            .drop("_first", "_arrived")
        )
        outcome = take_applications(db, decided, last_request)
        accepted = outcome.results.filter("accepted").select("form_id", "user_id", "planet_name", "skills")
        sinks.write_batch(accepted, sink, "accepted", batch_id)
        sinks.write_batch(outcome.appends["alien_form"], sink, "alien_form", batch_id)
        sinks.write_batch(outcome.appends["skill_in_alien_form"], sink, "skill_in_alien_form", batch_id)
        sinks.write_batch(outcome.appends["request"], sink, "requests", batch_id)
        sinks.write_batch(outcome.rejects, sink, "rejected", batch_id)
        used = last_request + accepted.count()
        sinks.write_batch(spark.createDataFrame([(used,)], LAST_REQUEST), sink, "last_request", batch_id)

    judged = with_first_applications(forms, db)
    return _start(judged, handle, checkpoint, "application_intake", output_mode="update", trigger=trigger)


def accepted_forms(spark: SparkSession, sink: str) -> DataFrame:
    return sinks.read_output(spark, sink, "accepted", ACCEPTED_FORM).drop(sinks.BATCH)
