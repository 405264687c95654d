"""Repeated passages: remove every run of words that also stands somewhere else.

Texts are cut into blocks by content: all windows whose rarest-hashing short word
sequence (their anchor) is the same one form a block, so equal passages are cut into equal
blocks wherever they stand, and counting fingerprints finds a block's other occurrences without
comparing documents.  Where a repeated passage ends, the blocks around its boundary match only
in part; their windows are compared one by one, so the
result is exact to the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.session import stored
from casebook.llm.words import Words, text_blocks

WINDOW_WORDS = 35
ANCHOR_WORDS = 8


def first_lowest(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values, where its first lowest one is."""
    at, span = np.arange(len(values)), 1
    while span < width:
        step = min(span, width - span)
        left, right = at[:-step], at[step:]
        at = np.where(values[right] < values[left], right, left)
        span += step
    return at


def content_blocks(words: Words, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Blocks of consecutive windows with one anchor: first and last window, two fingerprints."""
    begin = words.windows(window)
    sums = words.sums()
    if not len(begin):
        return begin, begin, begin.astype(np.uint64), begin.astype(np.uint64)
    starts = np.arange(len(words.hash) - anchor + 1)
    grams = sums.of(starts, starts + anchor)
    at = first_lowest(grams, window - anchor + 1)[begin]
    new = np.ones(len(begin), bool)
    new[1:] = (at[1:] != at[:-1]) | (begin[1:] != begin[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(begin)) - 1
    return begin[first], begin[last], grams[at[first]], sums.of(begin[first], begin[last] + window)


def _indexer(window: int, anchor: int):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in text_blocks(batch.column("text")):
                words = Words(data, bounds)
                first, last, anchors, blocks = content_blocks(words, window, anchor)
                text = words.text[first]
                keys = batch.column("row_key").to_numpy()[rows]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[text]),
                        pa.array((first - words.first[text]).astype(np.int32)),
                        pa.array((last - first + 1).astype(np.int32)),
                        pa.array(anchors.view(np.int64)),
                        pa.array(blocks.view(np.int64)),
                    ],
                    ["row_key", "first", "windows", "anchor", "block"],
                )

    return index


def _ranges(begin: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the ranges, and which range each is in."""
    which = np.repeat(np.arange(len(begin)), length)
    return begin[which] + np.arange(len(which)) - np.repeat(np.cumsum(length) - length, length), which


def _flat(batch: pa.RecordBatch, column: str, rows: slice) -> tuple[np.ndarray, list[np.ndarray]]:
    """The structs of a list column as arrays by field, and how many each row has."""
    lists = batch.column(column).slice(rows.start, rows.stop - rows.start)
    counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return counts, [field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()]


def _window_lister(window: int):
    def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in text_blocks(batch.column("text")):
                words = Words(data, bounds)
                counts, (first, windows, copies) = _flat(batch, "blocks", rows)
                text = np.repeat(np.arange(len(counts)), counts)
                at, which = _ranges(words.first[text] + first, windows)
                keys = batch.column("row_key").to_numpy()[rows]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[text[which]]),
                        pa.array((at - words.first[text[which]]).astype(np.int32)),
                        pa.array(copies[which].astype(np.int32)),
                        pa.array(words.sums().of(at, at + window).view(np.int64)),
                    ],
                    ["row_key", "first", "copies", "window"],
                )

    return list_windows


def _cutter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, data, bounds in text_blocks(batch.column("text")):
            words = Words(data, bounds)
            counts, (first, length) = _flat(batch, "spans", rows)
            text = np.repeat(np.arange(len(counts)), counts)
            steps = np.zeros(len(words.hash) + 1, np.int64)
            np.add.at(steps, words.first[text] + first, 1)
            np.subtract.at(steps, words.first[text] + first + length, 1)
            gone = np.cumsum(steps[:-1]) > 0
            kept = []
            raw = data.tobytes()
            removed = np.bincount(words.text[gone], minlength=len(counts))
            for i in range(len(counts)):
                parts = raw[bounds[i] : bounds[i + 1]].split()
                if removed[i]:
                    keep = ~gone[words.first[i] : words.first[i + 1]]
                    parts = [parts[j] for j in np.flatnonzero(keep)]
                kept.append(b" ".join(parts))
            part = batch.slice(rows.start, len(counts))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_key"),
                    pa.array(words.counts),
                    pa.array(removed),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ],
                ["doc_key", "n_words", "n_removed", "kept_text"],
            )


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_WORDS,
    anchor: int = ANCHOR_WORDS,
) -> DataFrame:
    """Each document without the words in any ``window`` that also begins somewhere else.

    One row for each input row: the id, ``n_words``, ``n_removed`` and ``kept_text``, the words
    left over with single blanks.  All occurrences go, the first one too; elsewhere may be in
    the same document, and overlapping windows count.  Words are runs without white space.
    Null and texts shorter than the window lose nothing; repeated rows are copies of each other.
    """
    keyed = docs.select(
        F.col(id_col).alias("doc_key"),
        F.xxhash64(id_col, text_col).alias("row_key"),
        F.col(text_col).alias("text"),
    )
    blocks = stored(
        keyed.select("row_key", "text").mapInArrow(
            _indexer(window, anchor),
            "row_key long, first int, windows int, anchor long, block long",
        ),
        "blocks",
    )
    by_block = blocks.groupBy("anchor", "block").agg(
        F.count("*").alias("copies"), F.min(F.struct("row_key", "first")).alias("sample")
    )
    by_anchor = (
        by_block.groupBy("anchor")
        .agg(F.sum("copies").alias("total"), F.count("*").alias("variants"))
        .filter("total > 1")
    )
    indexed = by_block.join(by_anchor, "anchor").drop("total")
    matched = stored(
        blocks.join(indexed, ["anchor", "block"]).select(
            "row_key",
            "first",
            "windows",
            F.least("copies", F.lit(2)).cast("int").alias("copies"),
            # Blocks that share an anchor but differ are a passage's boundary; of equal ones,
            # one stands for all.
            (
                (F.col("variants") > 1)
                & (F.struct("row_key", "first") == F.col("sample"))
            ).alias("boundary"),
        ),
        "matched",
    )
    boundary = (
        matched.filter("boundary")
        .groupBy("row_key")
        .agg(F.collect_set(F.struct("first", "windows", "copies")).alias("blocks"))
    )
    # A repeated row lists its windows twice; its blocks count as two copies anyway.
    windows = stored(
        keyed.select("row_key", "text")
        .join(boundary, "row_key")
        .mapInArrow(_window_lister(window), "row_key long, first int, copies int, window long"),
        "windows",
    )
    again = windows.groupBy("window").agg(F.sum("copies").alias("n")).filter("n > 1").select("window")
    spans = (
        matched.filter("copies > 1")
        .select("row_key", "first", (F.col("windows") + window - 1).alias("length"))
        .union(windows.join(again, "window").select("row_key", "first", F.lit(window)))
        .groupBy("row_key")
        .agg(F.collect_set(F.struct("first", "length")).alias("spans"))
    )
    id_type = docs.schema[id_col].dataType.simpleString()
    return (
        keyed.join(spans, "row_key", "left")
        .select("doc_key", "text", "spans")
        .mapInArrow(_cutter, f"doc_key {id_type}, n_words long, n_removed long, kept_text string")
        .withColumnRenamed("doc_key", id_col)
    )
