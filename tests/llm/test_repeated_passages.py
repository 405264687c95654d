"""Repeated windows against counting every window of every text."""

from __future__ import annotations

import random
import re
from collections import Counter

from casebook.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, window):
    texts = [(i, WORD.findall(text or "")) for i, text in rows]
    count = Counter(tuple(w[j : j + window]) for _, w in texts for j in range(len(w) - window + 1))
    found = Counter()
    for i, words in texts:
        gone = {
            k
            for j in range(len(words) - window + 1)
            if count[tuple(words[j : j + window])] > 1
            for k in range(j, j + window)
        }
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        found[i, len(words), len(gone), kept] += 1
    return found


def check(docs, **sizes):
    rows = docs.select("doc_id", "text").collect()
    cut = remove_repeated_passages(docs, **sizes)
    assert Counter(map(tuple, cut.collect())) == expected(rows, sizes.get("window", 35))


def test_passages_spliced_at_random(spark):
    rng = random.Random(5)
    pool = [[rng.choice("abcdefg") * rng.randint(1, 3) for _ in range(90)] for _ in range(6)]
    rows = []
    for i in range(150):
        words = [f"own{i}x{j}" for j in range(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 3)):
            source = rng.choice(pool)
            a = rng.randint(0, 80)
            words += source[a : a + rng.randint(1, 60)] + [f"w{rng.randint(0, 5)}"] * rng.randint(0, 9)
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    check(docs, window=12, anchor=3)
    check(docs)


def test_stored_and_odd_documents(spark, odd, odd_docs):
    check(spark.read.parquet(f"{odd}/documents.parquet"))
    check(odd_docs)


def test_no_documents(no_docs):
    assert remove_repeated_passages(no_docs).count() == 0
