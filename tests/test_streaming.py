"""Streams that run for ever: even writes, nothing left behind, nothing read again."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from casebook.session import checkpoint_dir, passing_tables, stored
from casebook.sources.registry import Registry
from casebook.streaming import sinks, streams


def stored_folders(spark):
    root = checkpoint_dir(spark).removeprefix("file:")
    return {name for name in os.listdir(root) if "-" in name and not name.startswith(".") and len(name) > 36 and "rdd" not in name}


def test_one_days_batch_is_written_by_many_tasks(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "ROWS_A_WRITER", 50)
    reports = spark.read.parquet(f"{sf001}/tracking_report.parquet")
    today = reports.withColumn("report_date", F.lit("2024-06-15").cast("date"))
    few = reports.filter("id % 50 = 0").withColumn("report_date", F.when(F.col("id") % 100 == 0, F.lit("2024-06-14").cast("date")))
    sinks.write_batch(today.unionByName(few), str(tmp_path), "reports", 0, ["report_date"])
    folder = tmp_path / "reports" / "batch_id=0"
    files = {day.name: len(list(day.glob("*.parquet"))) for day in folder.iterdir() if day.is_dir()}
    assert files["report_date=2024-06-15"] >= 5
    assert files["report_date=2024-06-14"] <= 2 and len(files) == 3
    assert spark.read.parquet(str(folder)).count() == today.count() + few.count()


def test_passing_tables_go_and_others_stay(spark):
    kept = stored(spark.range(3), "kept-table")
    before = stored_folders(spark)

    @passing_tables()
    def job():
        rows = stored(spark.range(5), "passing-table")
        assert stored_folders(spark) > before
        return rows.count()

    assert (job(), job()) == (5, 5)
    assert stored_folders(spark) == before and kept.count() == 3


@pytest.mark.parametrize("start, table", [(streams.start_report_intake, "tracking_report"), (streams.start_application_intake, "alien_form")])
def test_batches_leave_no_tables_behind(spark, sf001, tmp_path, start, table):
    db = Registry(spark, sf001)
    before = stored_folders(spark)
    feed, sink, checkpoint = (str(tmp_path / name) for name in ("feed", "sink", "checkpoint"))
    for part in range(2):
        db[table].filter(F.col("id") % 2 == part).write.mode("append").parquet(feed)
        start(streams.feed(spark, table, feed), db, sink, checkpoint).awaitTermination()
    assert stored_folders(spark) == before


def test_earlier_applicants_are_known_without_reading_earlier_output(spark, sf001, tmp_path):
    """Each half of the forms arrives by itself; what the first half wrote is moved away."""
    db = Registry(spark, sf001)
    feed, sink, checkpoint = (str(tmp_path / name) for name in ("feed", "sink", "checkpoint"))
    middle = db["alien_form"].agg(F.median("id")).first()[0]
    run = lambda: streams.start_application_intake(streams.feed(spark, "alien_form", feed), db, sink, checkpoint).awaitTermination()
    db["alien_form"].filter(F.col("id") <= middle).write.mode("append").parquet(feed)
    run()
    first = {r.user_id for r in streams.accepted_forms(spark, sink).collect()}
    for name in ("accepted", "alien_form", "requests", "rejected", "skill_in_alien_form"):
        os.rename(f"{sink}/{name}", f"{tmp_path}/moved-{name}")
    db["alien_form"].filter(F.col("id") > middle).write.mode("append").parquet(feed)
    run()
    second = {r.user_id for r in streams.accepted_forms(spark, sink).collect()}
    assert first and second and not first & second
