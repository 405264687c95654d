"""Each stage takes effect on what the one before kept."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_drop_what_they_should(spark, tmp_path):
    rng = random.Random(6)
    prose = lambda n: " ".join(f"w{rng.randint(0, 5000)}" for _ in range(n))
    item, copied = prose(30), prose(80)
    rows = [(i, prose(60), "en", f"s{i % 2}", 0) for i in range(40)]
    rows += [rows[0], (50, "too short", "en", "s0", 0), (51, None, "en", "s0", 0)]
    rows += [(60, copied, "en", "s0", 0), (61, f"{copied} end", "en", "s1", 0)]
    rows += [(70, f"{prose(30)} {item} {prose(10)}", "en", "s0", 0)]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    seen = []
    for _, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stage(spark, docs, str(tmp_path))
        seen.append(sorted(r.doc_id for r in docs.collect()))
        if len(seen) < 5:
            assert docs.columns == columns
    first = [*range(40)]
    assert seen[0] == [0, *first, 60, 61, 70]
    assert seen[1] == [*first, 60, 70]
    assert seen[2] == [*first, 60]
    assert set(seen[3]) <= set(seen[2]) and len(seen[3]) > 20
    assert seen[4] == seen[3]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(seen[4])


def test_odd_documents_pass_all_stages(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0


def test_stages_take_empty_tables_and_clashing_columns(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumns(
        {name: F.lit(1) for name in ("row_key", "key", "row", "cell0", "drawn")}
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), sf001).count() == 0
        assert sorted(stage(spark, docs, sf001).columns) == sorted(docs.columns)
    assert corpus_pipeline.to_tokens(spark, docs.limit(0), sf001).count() == 0
