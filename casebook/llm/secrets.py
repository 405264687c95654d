"""Secret scans: patterns for known credentials, and automata for others of their format.

What the patterns find is labelled by kind.  From a bounded sample of these credentials one
probabilistic automaton is inferred for each kind; every other long token of the corpus is then
scored, and those that a credential format explains far better than prose or plain numbers do
are reported too.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.llm.automata import Automaton
from casebook.session import stored
from casebook.llm.words import text_blocks

KINDS = ("assign", "access", "hex")
#: Other tokens that look like a credential.
FORMAT = "format"
#: Credentials of each kind that an automaton is inferred from, the first by their hash.
MAX_EXAMPLES = 500
#: Candidates need as many characters, and a likelihood this many times that of other text.
MIN_CANDIDATE = 16
MIN_LOG_RATIO = 4.0

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_HAS_ASSIGN = re.compile("[:=]")
_CANDIDATE = re.compile(rf"(?<![A-Za-z0-9+/_=.@-])[A-Za-z0-9+/_=-]{{{MIN_CANDIDATE},}}(?![@.][A-Za-z0-9])")
_DIGIT = re.compile("[0-9]")


def known_secrets(text: str) -> list[tuple[int, int, int, str]]:
    """Start, kind's place in ``KINDS``, end and credential of each match, in this order."""
    found = []
    if _HAS_ASSIGN.search(text):
        found += [(m.start(), 0, m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    if _DIGIT.search(text) or len(text) >= 24:
        found += [(m.start(), 2, m.end(), m[0]) for m in _HEX.finditer(text)]
    return sorted(found)


class FormatModel:
    """One automaton for each kind of credential, against prose and plain numbers."""

    def __init__(self, examples: dict[str, list[str]]):
        self.automata = [Automaton(values) for values in examples.values() if values]

    def accepts(self, token: str) -> bool:
        """Whether a credential's format explains ``token`` far better than other text does."""
        if not _DIGIT.search(token) or not re.search("[A-Za-z]", token):
            return False
        # In prose letters are common and digits rare; identifiers keep runs of either.
        other, before = 0.0, ""
        for character in token:
            kind = "d" if character.isdigit() else "l" if character.isalpha() else "s"
            change = 0.1 if before and kind != before else 0.9
            other += math.log(change / {"d": 10, "l": 20, "s": 5}[kind])
            before = kind
        best = max((a.log_likelihood(token) for a in self.automata), default=-math.inf)
        return best - other >= MIN_LOG_RATIO


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [s for text in batch.column("text").to_pylist() for s in known_secrets(text or "")]
        yield pa.RecordBatch.from_arrays(
            [pa.array([KINDS[s[1]] for s in found], pa.string()), pa.array([s[3] for s in found], pa.string())],
            ["kind", "value"],
        )


def learn_formats(docs: DataFrame, text_col: str = "text", max_examples: int = MAX_EXAMPLES) -> FormatModel:
    """Infer the formats of the credentials that patterns find in ``docs``."""
    # Every pattern's match has a digit, a colon, an equals sign or 20 letters in a row.
    may = F.col(text_col).rlike("[0-9:=]|[A-Za-z]{20}")
    values = stored(
        docs.filter(may)
        .select(F.col(text_col).alias("text"))
        .mapInArrow(_labelled, "kind string, value string")
        .distinct(),
        "credentials",
    )
    return FormatModel(
        {
            kind: [
                row.value
                for row in values.filter(F.col("kind") == kind)
                .orderBy(F.xxhash64("value"), "value")
                .limit(max_examples)
                .collect()
            ]
            for kind in KINDS
        }
    )


def scan_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: FormatModel | None = None
) -> DataFrame:
    """Each document's credentials: one row for each input row.

    Columns: the id and ``spans``, an array of ``kind``, ``begin`` and ``end`` (code points, end
    exclusive) in order of begin and kind.  Kinds are ``assign``, ``access`` and ``hex`` for the
    patterns and ``format`` for tokens that ``model`` (by default learnt from ``docs``) takes for
    credentials; these never overlap a pattern's span.  Null is an empty text, and repeated rows
    are scanned alike.
    """
    model = model or learn_formats(docs, text_col)

    def spans_of(text: str) -> list[dict]:
        found = [(begin, kind, end) for begin, kind, end, _ in known_secrets(text)]
        if _DIGIT.search(text):
            for m in _CANDIDATE.finditer(text):
                if all(m.end() <= b or e <= m.start() for b, _, e in found) and model.accepts(m[0]):
                    found.append((m.start(), len(KINDS), m.end()))
        names = (*KINDS, FORMAT)
        return [{"kind": names[kind], "begin": b, "end": e} for b, kind, e in sorted(found)]

    span = pa.struct([("kind", pa.string()), ("begin", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, _ in text_blocks(batch.column("text")):
                part = batch.slice(rows.start, rows.stop - rows.start)
                spans = [spans_of(text or "") for text in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(spans, pa.list_(span))], ["key", "spans"]
                )

    key_type = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
        .mapInArrow(scan, f"key {key_type}, spans array<struct<kind:string,begin:long,end:long>>")
        .withColumnRenamed("key", id_col)
    )
