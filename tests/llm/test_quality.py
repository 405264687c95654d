"""Text measures against a plain reading of their definitions, and lines that a host repeats."""

from __future__ import annotations

import re
from collections import Counter

from casebook.llm.quality import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if counts[w] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words),
        sum(map(len, words)),
        sum(text.count(c) for c in "#*$%&|<>"),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def found(row):
    return tuple(row)[1:]


COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")


def test_measures_match_their_definitions(spark, odd, odd_docs):
    stored = spark.read.parquet(f"{odd}/documents.parquet")
    for docs in (odd_docs, stored):
        expected = Counter((r.doc_id, *measures(r.text)) for r in docs.select("doc_id", "text").collect())
        rows = quality_rules(docs).select("doc_id", *COLUMNS).collect()
        assert Counter(map(tuple, rows)) == expected


def test_documents_of_shared_lines_are_rejected_and_others_kept(spark):
    notice = "accept all cookies to go on reading this page of our site today or leave it"
    menu = "home news weather sport travel money film books food games shop help contact"
    prose = lambda i: " ".join(f"{w}{i}" for w in "some words that only this one text has in it".split())
    rows = [(i, f"{notice}\n{menu}\n{prose(i)} {prose(-i)} {prose(i * 7)}", "a") for i in range(1, 31)]
    rows += [(100, f"{notice} \nwelcome\n{menu.upper()}", "a"), (101, f"{notice}\nwelcome\n{menu}", "b")]
    copied = "\n".join(prose(1000 + i) for i in range(9))
    rows += [(200 + i, copied, "a") for i in range(40)]
    rows += [(300 + i, f"{copied}\nedit {i}", "a") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.kept for r in quality_rules(docs).collect()}
    assert [i for i, keep in kept.items() if not keep] == [100]


def test_no_documents(no_docs):
    assert quality_rules(no_docs).count() == 0
