"""Numbering rows within keys of any size."""

from __future__ import annotations

from itertools import groupby

import pytest
from pyspark.sql import functions as F

from casebook.operators.keys import positions_within


@pytest.mark.parametrize("buckets", [1, 5, 40])
def test_a_key_with_most_rows_is_numbered_over_many_tasks(spark, buckets):
    rows = spark.range(0, 5000, 1, 7).select(
        F.when(F.col("id") % 10 < 8, 50).otherwise(F.col("id") % 97).cast("long").alias("key"),
        F.xxhash64("id").alias("order"),
        "id",
    )
    found = positions_within(rows, "key", ["order"], "n", buckets)
    assert found.columns == ["key", "order", "id", "n"]
    tasks = found.filter("key = 50").select(F.spark_partition_id()).distinct().count()
    assert tasks >= buckets // 2
    collected = sorted(found.collect(), key=lambda r: (r.key, r.order))
    assert len(collected) == 5000
    for _, group in groupby(collected, key=lambda r: r.key):
        numbers = [r.n for r in group]
        assert numbers == list(range(1, len(numbers) + 1))


def test_no_rows(spark):
    assert positions_within(spark.range(0), "id", []).count() == 0
