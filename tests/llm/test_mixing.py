"""Raked weights meet their marginals, and the sample follows them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from casebook.llm import mixing
from casebook.llm.mixing import cell_probabilities, content_kind, mix_to_targets, rake
from casebook.llm.token_counts import token_counts


def test_raked_totals_meet_both_marginals():
    totals = np.array([50.0, 30.0, 15.0, 5.0])
    rows, columns = np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])
    fitted = rake(totals, [rows, columns], [np.array([0.5, 0.5]), np.array([0.4, 0.6])])
    assert np.bincount(rows, fitted) == pytest.approx([0.5, 0.5])
    assert np.bincount(columns, fitted) == pytest.approx([0.4, 0.6])
    # Raking keeps the odds ratio of the table.
    assert fitted[0] * fitted[3] / fitted[1] / fitted[2] == pytest.approx(50 * 5 / 30 / 15)


@pytest.mark.parametrize("max_cells", [mixing.MAX_CELLS, 0])
def test_expected_tokens_meet_the_targets(spark, monkeypatch, max_cells):
    """Of 500 small sources and two large ones, on the driver and raked by Spark."""
    monkeypatch.setattr(mixing, "MAX_CELLS", max_cells)
    rows = [(f"s{i}", lang, 1.0 + i % 7) for i in range(500) for lang in ("de", "en") if (i + ord(lang[0])) % 3]
    rows += [("big", "en", 3000.0), ("big", "de", 500.0), ("large", "en", 900.0)]
    totals = spark.createDataFrame(rows, "source string, lang string, tokens double")
    weights = cell_probabilities(totals, ["source", "lang"], [None, {"de": 0.5, "en": 0.5}], 0.5)
    expected = {(r.source, r.lang): r.probability for r in weights.collect()}
    kept = {(source, lang): n * expected[source, lang] for source, lang, n in rows}
    all_kept, all_there = sum(kept.values()), sum(n for *_, n in rows)
    assert max(expected.values()) == pytest.approx(1)
    share = lambda tokens, k, value: sum(n for cell, n in tokens.items() if cell[k] == value)
    assert share(kept, 1, "de") / all_kept == pytest.approx(0.5, abs=1e-4)
    there = {(source, lang): n for source, lang, n in rows}
    roots = {source: (share(there, 0, source) / all_there) ** 0.5 for source, *_ in rows}
    for source in ("s1", "s2", "s499", "big", "large"):
        wanted = roots[source] / sum(roots.values())
        assert share(kept, 0, source) / all_kept == pytest.approx(wanted, rel=1e-2)


def test_sampled_tokens_meet_the_targets_in_any_script(spark):
    """Made-up texts: Chinese ones have no blanks, and weigh as many tokens as they have."""
    rows = [(i, "在河边有一座老磨坊" * 6 if i % 5 == 0 else "the old mill by the river stood for long " * 3, "zh" if i % 5 == 0 else "en", "a") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    mixed = mix_to_targets(docs, targets={"lang": {"zh": 0.5, "en": 0.5}})
    tokens = token_counts(mixed.select("lang", "text"), "lang").groupBy("lang").agg(F.sum("n_tokens").alias("n")).collect()
    share = {r.lang: r.n for r in tokens}
    assert share["zh"] / sum(share.values()) == pytest.approx(0.5, abs=0.03)


def test_odd_rows_are_drawn_alike_each_time(odd_docs, no_docs):
    first = mix_to_targets(odd_docs)
    assert set(odd_docs.columns) < set(first.columns)
    clashing = odd_docs.withColumns({"cell0": F.lit(1), "row": F.lit(2), "drawn": F.lit(3), "topic": F.lit(4)})
    assert sorted(mix_to_targets(clashing).columns) == sorted([*clashing.columns, "probability"])
    ids = sorted(r.doc_id or -1 for r in first.collect())
    assert ids == sorted(r.doc_id or -1 for r in mix_to_targets(odd_docs.repartition(3)).collect())
    assert not {0, 1} & set(ids)
    assert mix_to_targets(no_docs).count() == 0


def test_content_kinds(spark):
    """A sign counts by its share of the text's bytes, so characters of several bytes weigh more."""
    texts = {
        "a|b|c": "table",
        "|" + "é" * 49: "table",
        "|" + "é" * 50: "prose",
        "one\ntwo\n": "list",
        "\n" + "é" * 50: "prose",
        "built in 1904, " + "é" * 50: "record",
        "": "prose",
    }
    docs = spark.createDataFrame([(text,) for text in texts], "text string").withColumn("kind", content_kind(F.col("text")))
    assert {r.text: r.kind for r in docs.collect()} == texts
    # Looking up every character of a text would take most of the time of a mix.
    assert "translate" not in docs._jdf.queryExecution().analyzed().toString()
