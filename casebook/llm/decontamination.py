"""Benchmark decontamination: find benchmark passages in documents, word for word.

A benchmark item is cut into windows of consecutive words.  A document that holds a window
holds all of its words, so it is enough to look for each window's rarest one: the prefix of its
words in order of rarity that a full match cannot do without.  Documents meet a window only at
occurrences of that word; the window must then fit between the text's ends, and the words
around are compared with it.  All steps are built-in functions, and documents are not shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casebook.session import stored

WINDOW_WORDS = 10
#: Windows are broadcast in blocks of at most this many characters each.
BROADCAST_CHARS = 16_000_000

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of digits, ASCII letters in lower case and all non-ASCII characters."""
    ascii_only = F.length(text) == F.octet_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _CAPITALS, _CAPITALS.lower()))
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def benchmark_windows(benchmark: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Each item's distinct windows; an item of fewer words is one window."""
    words = benchmark.select(F.col(id_col).alias("item"), words_of(F.col(text_col)).alias("words"))
    last = F.greatest(F.size("words") - size + 1, F.lit(1))
    return (
        words.filter(F.size("words") > 0)
        .select("item", "words", F.explode(F.sequence(F.lit(1), last)).alias("at"))
        .select("item", F.slice("words", F.col("at"), F.lit(size)).alias("window"))
        .distinct()
    )


def _occurrences(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Where ``windows`` (few enough to broadcast) begin in ``texts``."""
    tokens = windows.select("window", F.posexplode("window").alias("offset", "token"))
    known = tokens.select("token").distinct()
    counts = (
        texts.select(F.explode("words").alias("token"))
        .join(F.broadcast(known), "token")
        .groupBy("token")
        .agg(F.count("*").alias("n"))
    )
    rarest = (
        tokens.join(counts, "token")  # a word that no document has rules its windows out
        .groupBy("window")
        .agg(F.min(F.struct("n", "token", "offset")).alias("first"), F.count("*").alias("found"))
        .filter(F.col("found") == F.size("window"))
        .select("window", "first.token", "first.offset")
    )
    start = F.col("position") - F.col("offset")
    return (
        texts.select("row_key", "words", F.posexplode("words").alias("position", "word"))
        .join(
            F.broadcast(rarest),
            (F.col("word") == F.col("token"))
            & (start >= 0)
            & (start + F.size("window") <= F.size("words"))
            & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window")),
        )
        .select("row_key", start.alias("start"), F.size("window").alias("length"), F.xxhash64("window").alias("window_key"))
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Each document's words inside benchmark passages: one row for each input row.

    Columns: the id, ``row_key`` (a fingerprint of id and text), ``n_words``, ``n_hit`` (words
    in any occurrence of a window), ``items`` (sorted ids, as strings, of the items with
    occurring windows) and ``contaminated``.  Null, empty and wordless texts, of documents or
    items, have no words and no windows; an item without an id marks words but is not listed;
    repeated rows are treated alike.
    """
    windows = stored(
        benchmark_windows(benchmark, item_id_col, item_text_col, window_words).withColumn(
            "window_key", F.xxhash64("window")
        ),
        "windows",
    )
    chars = windows.agg(F.sum(F.length(F.array_join("window", " ")))).first()[0] or 0
    blocks = 1 + chars // BROADCAST_CHARS
    texts = docs.select(
        F.xxhash64(id_col, text_col).alias("row_key"), words_of(F.col(text_col)).alias("words")
    )
    distinct = windows.select("window").distinct()
    found = [
        _occurrences(texts, distinct.filter(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block))
        for block in range(blocks)
    ]
    hits = stored(reduce(DataFrame.union, found), "benchmark-hits")
    spans = hits.groupBy("row_key").agg(
        F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans")
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda seen, span: F.struct(
            F.greatest(seen["end"], span["start"] + span["length"]).alias("end"),
            (
                seen["n"]
                + F.greatest(
                    F.lit(0), span["start"] + span["length"] - F.greatest(seen["end"], span["start"])
                )
            ).alias("n"),
        ),
    )["n"]
    items = (
        hits.select("row_key", "window_key")
        .distinct()
        .join(windows.select("window_key", F.col("item").cast("string").alias("item")), "window_key")
        .groupBy("row_key")
        .agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    marked = spans.select("row_key", covered.alias("n_hit")).join(items, "row_key")
    size = F.size(F.array_remove(F.split(text_col, r"[^0-9A-Za-z\x{80}-\x{10FFFF}]+"), ""))
    return (
        docs.select(
            id_col,
            F.xxhash64(id_col, text_col).alias("row_key"),
            F.greatest(size, F.lit(0)).cast("long").alias("n_words"),
        )
        .join(marked, "row_key", "left")
        .select(
            id_col,
            "row_key",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )
