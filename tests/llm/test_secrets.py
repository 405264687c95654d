"""Known patterns, and formats learnt from their matches.  All credentials here are made up."""

from __future__ import annotations

import random
import re
import string

from casebook.llm.automata import Automaton
from casebook.llm.secrets import FormatModel, known_secrets, scan_secrets

RNG = random.Random(8)
HEX = "0123456789abcdef"
draw = lambda chars, n: "".join(RNG.choice(chars) for _ in range(n))


def test_automaton_tells_its_format_from_others():
    automaton = Automaton([draw(HEX, 18) for _ in range(300)])
    assert automaton.states < 60
    inside = automaton.log_likelihood(draw(HEX, 18))
    assert inside > automaton.log_likelihood(draw(string.ascii_letters, 18)) + 20
    assert inside > automaton.log_likelihood("the-mill-in-summer") + 20


def test_patterns():
    text = "naïve Password = 'abc123' token:shrt secret=ab1 ſecret=abcdefg " + "AKIA" + "A1" * 8 + " " + "0f" * 12
    found = [(kind, text[a:b]) for a, kind, b, _ in known_secrets(text)]
    assert found == [(0, "Password = 'abc123"), (1, "AKIA" + "A1" * 8), (2, "0f" * 12)]


def test_unlabelled_credentials_are_found_and_words_are_not():
    model = FormatModel(
        {"assign": [draw(HEX, 18) for _ in range(400)], "access": ["AKIA" + draw(string.ascii_uppercase + "234567", 16) for _ in range(400)]}
    )
    held_out = [draw(HEX, 18) for _ in range(200)]
    assert sum(map(model.accepts, held_out)) >= 180
    ordinary = ["internationalisation2", "chapter12-section3-page44", "4111111111111111", "2024-01-31T10-20-30", "mail8exampledotcom"]
    assert not any(map(model.accepts, ordinary))


def test_spans_of_odd_documents(spark, odd, odd_docs, no_docs):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    texts = {}
    for row in docs.collect():
        texts.setdefault(row.doc_id, []).append(row.text or "")
    for row in scan_secrets(docs).collect():
        base = [(s.begin, s.kind, s.end) for s in row.spans if s.kind != "format"]
        options = []
        for text in texts[row.doc_id]:
            runs = [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
            keys = [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
            options.append(sorted([(m.start(), "hex", m.end()) for m in runs] + [(m.start(), "access", m.end()) for m in keys]))
        assert [s for s in base if s[1] != "assign"] in options
    assert scan_secrets(odd_docs).count() == odd_docs.count()
    assert scan_secrets(no_docs).count() == 0
