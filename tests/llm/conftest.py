"""Small document tables with the odd rows that every corpus job must take."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string, `key` string"

PROSE = "The river ran past the old mill, and nobody in the village could say how long it had stood"
#: Made-up texts: empty, blank, repeated, non-Latin, with odd white space, and very long.
ODD_TEXTS = [
    None,
    "",
    "  \n\t ",
    PROSE,
    PROSE,
    f"{PROSE}\n{PROSE}\n\n {PROSE} ",
    "naïve café — Привет, мир! 你好 🙂🙂 don't  stop now <|endoftext|> x<|endoftext|>",
    " leading and trailing \n blanks\r\n",
    "word " * 60,
    " ".join(f"{PROSE} {i}" for i in range(2000)),
    "a" * 70000 + " b" + "  " * 40000,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd texts with a null id, a repeated row and columns whose names jobs use inside."""
    rows = [
        (i, text, "en", "site" if i % 2 else None, None, "w", "k") for i, text in enumerate(ODD_TEXTS)
    ]
    rows += [rows[3], (None, PROSE, None, None, 1, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
