"""Results do not depend on how many partitions the shuffles use."""

from __future__ import annotations

import pytest

from casebook.plans import views
from compare import bag

JOBS = [
    "pending_visits",
    "allocate_report_ids",
    "free_nicknames",
    "professions_for_users",
    "agent_work_queue",
    "visitor_case_summary",
    "audit_all_rules",
]


@pytest.mark.parametrize("name", JOBS)
def test_same_rows_on_any_partitioning(spark, odd, name):
    job = getattr(views, name)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(bag(tuple(r) for r in job(spark, odd).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
