"""Relational division equals a brute-force subset test."""

from __future__ import annotations

import random

from casebook.operators.matching import match_sets


def test_match_sets_equals_subset_test(spark):
    rng = random.Random(5)
    # Made-up skill sets and requirements, skewed so that skill 1 is nearly everywhere.
    members = []
    for s in range(1, 120):
        held = {1} | {rng.randint(1, 30) for _ in range(rng.randint(0, 12))}
        members += [(s, k) for k in held] + [(s, 1)]
    members += [(500, None)]
    required = []
    for p in range(1, 40):
        needs = {1} | {rng.randint(1, 30) for _ in range(rng.randint(0, 4))} if p % 7 else set()
        required += [(p, k) for k in needs]
    m = spark.createDataFrame(members, "set_id bigint, skill_id bigint")
    r = spark.createDataFrame(required, "profession_id bigint, skill_id bigint")
    got = {(x.set_id, x.profession_id): (x.n_skills, x.rank) for x in match_sets(m, r).collect()}

    sets: dict[int, set] = {}
    for s, k in members:
        sets.setdefault(s, set())
        if k is not None:
            sets[s].add(k)
    needs: dict[int, set] = {}
    for p, k in required:
        needs.setdefault(p, set()).add(k)
    want = {}
    for s, held in sets.items():
        fits = sorted((p for p, need in needs.items() if need <= held), key=lambda p: (-len(needs[p]), p))
        for rank, p in enumerate(fits, 1):
            want[(s, p)] = (len(needs[p]), rank)
    assert got == want
