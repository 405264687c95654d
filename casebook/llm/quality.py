"""Quality rules: text statistics of each document and lines that a host repeats.

A line that many documents of one host share (menus, notices, licence lines) is no content.
Lines are normalised and hashed, each one's distinct documents per host are counted, lines
above the limit are taken out, and a document that is mostly such lines is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.session import stored
from casebook.llm.words import SPACES, U64, Words, byte_sums, covered, mix, per_text, text_blocks

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: A line in more distinct documents of a host than this is boilerplate.
MAX_LINE_DOCUMENTS = 10
#: A document that loses more of its words than this with such lines is depleted.
MAX_REMOVED_PERCENT = 70

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
_MEASURES = (
    "row_key long, host_key long, body long, n_words long, word_chars long, n_symbols long,"
    " n_dup_lines long, n_repeat_words long, lines array<struct<line:long,words:long>>"
)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def _measure_block(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    words = Words(data, bounds, lower=True)
    texts, n = len(bounds) - 1, len(words.hash)
    sums = words.sums()
    salt = mix(np.arange(1, texts + 1).astype(U64))

    exact = Words(data, bounds)
    begin = exact.windows(REPEAT_WINDOW)
    grams = exact.sums().of(begin, begin + REPEAT_WINDOW) ^ salt[exact.text[begin]]
    repeats = covered(begin[_repeated(grams)], REPEAT_WINDOW, n)

    # A word opens a line if a line feed, or the text's start, lies before it.
    feeds = np.concatenate([[-1], np.flatnonzero(data == 10), [len(data)]])
    line = np.searchsorted(feeds, words.start)
    opens = np.ones(n, bool)
    opens[1:] = (line[1:] != line[:-1]) | (words.text[1:] != words.text[:-1])
    first = np.flatnonzero(opens)
    last = np.append(first[1:], n)[: len(first)]
    text = words.text[first]
    whole = byte_sums(data).of(
        np.maximum(feeds[line[first] - 1] + 1, bounds[text]),
        np.minimum(feeds[line[first]], bounds[text + 1]),
    )
    _, earliest = np.unique(whole ^ salt[text], return_index=True)
    again = np.ones(len(first), bool)
    again[earliest] = False
    line_first = np.searchsorted(text, np.arange(texts + 1))

    normal, length = sums.of(first, last), last - first
    # The longest line stands for the document's own content.
    by_length = np.lexsort((normal, length, text))
    body = np.zeros(texts, U64)
    body[text[by_length]] = normal[by_length]

    characters = ((data & 0xC0) != 0x80) & ~SPACES[data]
    return {
        "body": body.view(np.int64),
        "n_words": words.counts,
        "word_chars": per_text(characters, bounds),
        "n_symbols": per_text(_SYMBOLS[data], bounds),
        "n_dup_lines": per_text(again, line_first),
        "n_repeat_words": per_text(repeats, words.first),
        "line_first": line_first,
        "line": normal.view(np.int64),
        "words": length,
    }


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, bounds in text_blocks(batch.column("text")):
            found = _measure_block(data, bounds)
            lines = pa.StructArray.from_arrays(
                [pa.array(found.pop("line")), pa.array(found.pop("words"))], ["line", "words"]
            )
            offsets = pa.array(found.pop("line_first").astype(np.int32))
            part = batch.slice(rows.start, rows.stop - rows.start)
            yield pa.RecordBatch.from_pydict(
                {name: part.column(name) for name in part.schema.names if name != "text"}
                | {name: pa.array(values) for name, values in found.items()}
                | {"lines": pa.ListArray.from_arrays(offsets, lines)}
            )


def quality_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    max_line_documents: int = MAX_LINE_DOCUMENTS,
    max_removed_percent: int = MAX_REMOVED_PERCENT,
) -> DataFrame:
    """Each document's measures and verdict: one row for each input row.

    Columns: the id, ``row_key`` (a fingerprint of id, text and host), ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``n_removed_words``
    (in lines that too many documents of the host share), ``base_failed`` and ``kept``.

    Copies of a text count as one document.  A line counts only if the documents with it
    differ in their longest line too, in at least half the cases: lines that recur because
    whole documents are near copies are left to deduplication.  Null and empty texts have
    no words and fail the base rules; a null host is a host of its own; a repeated row is
    measured like its copy.
    """
    keyed = docs.select(
        F.col(id_col).alias("doc_key"),
        F.xxhash64(text_col).alias("text_key"),
        F.xxhash64(id_col, text_col, host_col).alias("row_key"),
        F.xxhash64(host_col).alias("host_key"),
        F.col(text_col).alias("text"),
    )
    id_type = docs.schema[id_col].dataType.simpleString()
    measures = stored(
        keyed.mapInArrow(_measure, f"doc_key {id_type}, text_key long, {_MEASURES}").withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "quality",
    )
    lines = measures.select("row", "host_key", "text_key", "body", F.inline("lines")).select(
        "row", "text_key", "body", "words", F.xxhash64("host_key", "line").alias("line_key")
    )
    # Two rounds of grouping count distinct texts without gathering a line's texts.
    texts = lines.groupBy("line_key", "text_key").agg(F.first("body").alias("body"))
    bodies = texts.groupBy("line_key", "body").agg(F.count("*").alias("texts"))
    shared = (
        bodies.groupBy("line_key")
        .agg(F.count("*").alias("bodies"), F.sum("texts").alias("texts"))
        .filter((F.col("bodies") > max_line_documents) & (2 * F.col("bodies") >= F.col("texts")))
        .select("line_key")
    )
    removed = (
        lines.join(shared, "line_key").groupBy("row").agg(F.sum("words").alias("n_removed_words"))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    depleted = 100 * F.col("n_removed_words") > max_removed_percent * F.col("n_words")
    return (
        measures.join(removed, "row", "left")
        .withColumn("n_removed_words", F.coalesce("n_removed_words", F.lit(0)))
        .select(
            F.col("doc_key").alias(id_col),
            "row_key",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "n_removed_words",
            failed.alias("base_failed"),
            (~failed & ~depleted).alias("kept"),
        )
    )
