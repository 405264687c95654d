"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from casebook.llm import ranked_search as module
from casebook.llm.ranked_search import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return TERM.findall(lower)


def brute_force(docs, queries, best=10):
    counts = [(key, Counter(terms(text))) for key, text in docs]
    counts = [(key, count) for key, count in counts if count]
    held = Counter(term for _, count in counts for term in count)
    n, total = len(counts), sum(sum(count.values()) for _, count in counts)
    found = set()
    for query, text in set(queries):
        ranked = []
        for key, count in counts:
            m = 25 + 75 * sum(count.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                * (10**9 * count[t] // (1000 * count[t] + 8 * m))
                for t in terms(text)
            )
            if score > 0:
                ranked.append((-score, key is None, key or 0))
        for rank, (score, null, key) in enumerate(sorted(ranked)[:best], 1):
            found.add((query, rank, None if null else key, -score))
    return found


def rows(df, *columns):
    return [tuple(row) for row in df.select(*columns).collect()]


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_best_documents_of_all(spark, request, folder):
    path = request.getfixturevalue(folder)
    docs, items = (spark.read.parquet(f"{path}/{t}.parquet") for t in ("documents", "benchmark"))
    found = ranked_search(docs, items).collect()
    expected = brute_force(rows(docs, "doc_id", "text"), rows(items, "item_id", "text"))
    assert len(found) == len(expected)
    assert set(map(tuple, found)) == expected


def test_small_blocks_ties_and_odd_rows(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(module, "QUERY_BYTES", 40)
    monkeypatch.setattr(module, "TABLE_SIZE", 16)
    asked = [(1, "old MILL, old river"), (1, "old MILL, old river"), (1, "мир 你好"), (None, "stood b")]
    asked += [(2, None), (3, ""), (4, "nowhere"), (5, "word")]
    many = spark.createDataFrame([(i, "river old old b") for i in range(100, 140)], "doc_id long, text string")
    docs = odd_docs.unionByName(many, allowMissingColumns=True)
    items = spark.createDataFrame(asked, "item_id long, text string")
    found = ranked_search(docs, items, best=5)
    assert found.count() == len(brute_force(rows(docs, "doc_id", "text"), asked, 5))
    assert set(map(tuple, found.collect())) == brute_force(rows(docs, "doc_id", "text"), asked, 5)


def test_nothing_to_search(spark, no_docs, odd_docs):
    items = spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert ranked_search(no_docs, items).count() == 0
    assert ranked_search(odd_docs, items.filter("false")).count() == 0
