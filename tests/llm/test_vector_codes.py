"""Vector codes against the same rounds in plain Python integers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casebook.llm.vector_codes import compress_vectors, exact_product

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def brute_force(rows, parts=8, entries=16, rounds=6):
    """Codebooks, and the sorted codes and errors, of rows of an id and a vector."""
    kept = [(i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept = [(i, [math.floor(4096 * x) for x in v]) for i, v in sorted(kept)]
    width = len(kept[0][1]) // parts
    cut = lambda v: [v[p * width : (p + 1) * width] for p in range(parts)]
    vectors = [cut(v) for _, v in kept]
    books = [[v[p] for v in vectors[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda p, v: min((far(v[p], entry), e) for e, entry in enumerate(books[p]))
    for _ in range(rounds):
        chosen = [[near(p, v)[1] for p in range(parts)] for v in vectors]
        for p in range(parts):
            for e in range(len(books[p])):
                mine = [v[p] for v, c in zip(vectors, chosen) if c[p] == e]
                if mine:
                    books[p][e] = [sum(x) // len(mine) for x in zip(*mine)]
    coded = []
    for (i, _), v in zip(kept, vectors):
        best = [near(p, v) for p in range(parts)]
        coded.append((i, bytes(e for _, e in best), sum(d for d, _ in best)))
    return books, sorted(coded)


def check(df):
    found = compress_vectors(df, keep=["label"])
    books, coded = brute_force([(r.vec_id, r.embedding) for r in df.collect()])
    assert found.codebooks.tolist() == books
    assert sorted((r.vec_id, bytes(r.code), r.error) for r in found.codes.collect()) == coded


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_codes_of_stored_vectors(spark, request, folder):
    check(spark.read.parquet(f"{request.getfixturevalue(folder)}/embeddings.parquet"))


def test_odd_vectors(spark):
    """Fewer vectors than entries, ties, repeated rows, and vectors to be left out."""
    nan, inf = float("nan"), float("inf")
    rows = [(i, [x] * 8, i % 2 or None, "c") for i, x in enumerate([0.5, -0.5, 0.5, -1e-6, 9000.25])]
    rows += [rows[0], (7, None, 1, "c"), (8, [nan] * 8, 1, "c"), (9, [inf] + [0.0] * 7, 1, "c"), (10, [None] * 8, 1, "c")]
    df = spark.createDataFrame(rows, SCHEMA)
    check(df)
    assert compress_vectors(df, keep=["label", "code"]).codes.columns.count("code") == 2


def test_no_vectors(spark):
    found = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert found.codes.count() == 0 and found.codebooks.size == 0


def test_uneven_vectors_are_an_error(spark):
    df = spark.createDataFrame([(1, [0.5] * 8, 1, "c"), (2, [0.5] * 16, 1, "c")], SCHEMA).coalesce(1)
    with pytest.raises(Exception, match="one length"):
        compress_vectors(df)


@settings(max_examples=100, deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 29), st.integers(1, 40))
def test_product_is_exact(seed, bits, width):
    random = np.random.default_rng(seed)
    draw = lambda *shape: random.integers(-(2**bits), 2**bits, shape, endpoint=True)
    left, right = draw(2, 7, width), draw(2, width, 5)
    exact = left.astype(object) @ right.astype(object)
    if np.abs(exact).max() < 2**63:
        assert (exact_product(left, right) == exact).all()
