"""Benchmark passages against comparing every window with every position."""

from __future__ import annotations

import random
import re
from collections import Counter

from casebook.llm import decontamination
from casebook.llm.decontamination import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9)) if w else ():
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    sizes = {len(w) for w in windows}
    found = Counter()
    for doc_id, text in docs:
        w, hit, of = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    of |= windows[tuple(w[i : i + n])]
        ids = sorted(str(i) for i in of if i is not None)
        found[doc_id, len(w), len(hit), ",".join(ids), bool(hit)] += 1
    return found


def check(docs, items):
    result = decontaminate(docs, items).drop("row_key").collect()
    found = Counter((r.doc_id, r.n_words, r.n_hit, ",".join(r["items"]), r.contaminated) for r in result)
    assert found == expected(
        docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect()
    )


def test_stored_documents(spark, odd):
    check(spark.read.parquet(f"{odd}/documents.parquet"), spark.read.parquet(f"{odd}/benchmark.parquet"))


def test_passages_of_few_words_in_several_blocks(spark, odd_docs, no_docs, monkeypatch):
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice("a B c É 7 word's".split()) for _ in range(n))
    docs = spark.createDataFrame([(i, text(rng.randint(0, 80))) for i in range(120)], "doc_id long, text string")
    items = [(i, text(rng.choice([0, 1, 3, 9, 10, 14]))) for i in range(40)] + [(None, "b c b"), (3, None), (3, "7 7")]
    items = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(decontamination, "BROADCAST_CHARS", 600)
    check(docs, items)
    check(odd_docs, items)
    assert decontaminate(no_docs, items).count() == 0
    assert not decontaminate(docs, items.limit(0)).filter("contaminated").count()
