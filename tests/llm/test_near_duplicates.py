"""Signatures estimate weighted similarity, and classes hold exactly the linked documents."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from casebook.llm import near_duplicates as near_duplicates_module
from casebook.llm.components import connected_components
from casebook.llm.dart_minhash import signatures
from casebook.llm.near_duplicates import near_duplicates
from casebook.llm.words import mix


def test_equal_coordinates_estimate_weighted_similarity():
    elements = mix(np.arange(1, 400, dtype=np.uint64))
    a, b = elements[:300], elements[60:]
    both = signatures(np.concatenate([a, b]), np.repeat([0, 1], [len(a), len(b)]), 3, 4000)
    assert (both[0] == both[1]).mean() == pytest.approx(240 / 399, abs=0.03)
    assert np.isfinite(both[:2]).all() and np.isinf(both[2]).all()
    one = signatures(elements[:1], np.zeros(1, int), 1, 140)
    assert np.isfinite(one).all()


def shingles(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def classes(rows):
    """Components over all pairs, by brute force."""
    sets = [shingles(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                root[find(i)] = find(j)
    groups = defaultdict(list)
    for i, (doc_id, _) in enumerate(rows):
        groups[find(i)].append(doc_id)
    return Counter(tuple(sorted(g, key=str)) for g in groups.values())


def found_classes(rows):
    groups = defaultdict(list)
    for i, row in enumerate(rows):
        groups[row.class_id if row.class_id is not None else f"none {i}"].append(row.doc_id)
    return Counter(tuple(sorted(g, key=str)) for g in groups.values())


def test_classes_are_the_components_of_all_similar_pairs(spark):
    rng = random.Random(3)
    rows = []
    for group in range(30):
        words = [f"w{rng.randint(0, 900)}" for _ in range(rng.randint(40, 200))]
        for copy in range(rng.choice([1, 1, 2, 5, 25])):
            edited = list(words)
            for _ in range(rng.randint(0, 2)):
                edited[rng.randrange(len(edited))] = f"e{rng.randint(0, 10**6)}"
            rows.append((len(rows), " ".join(edited)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    result = near_duplicates(docs).collect()
    assert found_classes(result) == classes(rows)
    keepers = Counter(r.class_id for r in result if r.keeper)
    assert set(keepers.values()) == {1} and set(keepers) == {r.class_id for r in result}


def test_pairs_in_a_family_just_below_the_limit_are_found(spark):
    # Made-up texts: 200 pairs on one template, 0.82 alike within a pair and 0.79 across pairs.
    template = [f"t{i}" for i in range(500)]
    rows = []
    for pair in range(200):
        shared = [f"p{pair}x{i}" for i in range(12)]
        rows += [
            (2 * pair + copy, " ".join(template + shared + [f"o{pair}y{copy}z{i}" for i in range(54)]))
            for copy in range(2)
        ]
    sets = [shingles(text) for _, text in rows[:3]]
    alike = lambda a, b: len(a & b) / len(a | b)
    assert alike(sets[0], sets[1]) > 0.8 > alike(sets[0], sets[2]) > 0.77
    result = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in result} == {i: i - i % 2 for i in range(400)}


def test_a_family_on_one_template_is_not_expanded_into_pairs(spark, monkeypatch):
    # Made-up texts: up to six words of one template changed, so that many are just too far apart.
    rng = random.Random(5)
    template = [f"t{i}" for i in range(150)]
    rows = []
    for doc_id in range(500):
        words = list(template)
        for at in rng.sample(range(150), rng.choice([1, 2, 3, 4, 4, 5, 6])):
            words[at] = f"e{rng.randint(0, 10**6)}"
        rows.append((doc_id, " ".join(words)))
    compared = []

    def counted(early, late):
        pairs = candidates(early, late)
        compared.append(pairs.count())
        return pairs

    candidates = near_duplicates_module._candidates
    monkeypatch.setattr(near_duplicates_module, "_candidates", counted)
    result = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert found_classes(result) == classes(rows)
    assert sum(compared) < 2 * len(rows)


def test_odd_documents(odd_docs, no_docs):
    rows = near_duplicates(odd_docs).collect()
    by_id = {r.doc_id: r.class_id for r in rows}
    assert len(rows) == odd_docs.count()
    assert [by_id[i] for i in (0, 1, 2, 3, 4, None)] == [0, 1, 2, 3, 3, 3]
    assert near_duplicates(no_docs).count() == 0
    assert near_duplicates(odd_docs, by_count=True).count() == len(rows)


def test_components_of_a_long_path(spark):
    order = random.Random(1).sample(range(500), 500)
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {i: 0 for i in range(1, 500)}
