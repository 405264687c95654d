"""Counts against a plain reading, a proper distribution, and held-out texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from casebook.llm.elias_fano import EliasFano
from casebook.llm.language_model import score_texts, tokens_of, train

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return [*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_elias_fano_round_trip():
    rng = np.random.default_rng(2)
    for top, n in ((1 << 36, 5000), (1 << 62, 700), (3000, 900), (10**6, 2000), (5, 3)):
        numbers = np.unique(rng.integers(0, top, n)).astype(np.uint64)
        coded = EliasFano.encode(numbers)
        assert (coded.get(np.arange(len(numbers))) == numbers).all()
        assert (coded.find(numbers) == np.arange(len(numbers))).all()
        others = np.setdiff1d(rng.integers(0, 2 * top, n).astype(np.uint64), numbers)
        assert (coded.find(others) == -1).all()


def test_base_scores_follow_the_formula(spark, odd, odd_docs):
    for docs in (odd_docs, spark.read.parquet(f"{odd}/documents.parquet")):
        training = docs.filter("doc_id % 3 != 1")
        counts = Counter(t for r in training.collect() for t in tokens(r.text))
        n, v = sum(counts.values()), len(counts)
        log = lambda t: math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1)))
        expected = sorted(
            (r.doc_id or -1, len(t := tokens(r.text)), sum(counts[x] > 0 for x in t), n, sum(map(log, t)))
            for r in docs.collect()
        )
        found = sorted(
            (r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, r.base_score)
            for r in score_texts(docs, train(training)).collect()
        )
        assert [f[:4] for f in found] == [e[:4] for e in expected]
        assert [f[4] for f in found] == pytest.approx([e[4] for e in expected])


def test_probabilities_of_all_next_words_add_up(spark):
    rng = random.Random(1)
    words = "a b c d e".split()
    texts = [(i, " ".join(rng.choices(words, [5, 3, 2, 1, 1], k=6))) for i in range(200)]
    model = train(spark.createDataFrame(texts, "doc_id long, text string"))
    known = tokens_of(np.frombuffer(b"a b c d e never", np.uint8), np.array([0, 15]))[0]
    for context in known:
        row = np.stack([np.full(len(known), context), known], axis=1).ravel()
        assert model.probabilities(row)[2][1::2].sum() == pytest.approx(1, abs=0.03)


def test_a_very_frequent_pair_keeps_its_probability(spark):
    model = train(spark.createDataFrame([(0, "a b " * 100_000)], "doc_id long, text string"))
    a, b = tokens_of(np.frombuffer(b"a b", np.uint8), np.array([0, 3]))[0][:2]
    assert model.probabilities(np.array([a, b]))[2][1] == pytest.approx(1, abs=0.01)


def test_a_pair_seen_once_counts(spark):
    text = " ".join(f"w{i}" for i in range(1000))
    model = train(spark.createDataFrame([(0, text)], "doc_id long, text string"))
    tokens = tokens_of(np.frombuffer(b"w7 w8 w7 w9", np.uint8), np.array([0, 11]))[0]
    after = model.probabilities(tokens)[2]
    assert after[1] > 0.25 > 0.01 > after[3]


def test_word_order_raises_held_out_likelihood(spark):
    rng = random.Random(2)
    follow = {i: rng.sample(range(60), 4) for i in range(60)}

    def text():
        at, out = rng.randrange(60), []
        for _ in range(80):
            out.append(f"w{at}")
            at = rng.choice(follow[at])
        return " ".join(out)

    docs = spark.createDataFrame([(i, text()) for i in range(400)], "doc_id long, text string")
    scores = score_texts(docs.filter("doc_id >= 300"), train(docs.filter("doc_id < 300")))
    mean = scores.agg(F.sum("score") / F.sum("n_tokens"), F.sum("base_score") / F.sum("n_tokens")).first()
    # Each word has 4 successors among 60.
    assert mean[0] == pytest.approx(-math.log10(4), abs=0.1) and mean[1] < -1.6


def test_no_documents(spark, no_docs, odd_docs):
    assert score_texts(no_docs, train(odd_docs)).count() == 0
    assert score_texts(odd_docs, train(no_docs)).filter("n_known > 0").count() == 0
