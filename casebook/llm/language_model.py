"""A word-pair language model of a corpus, kept as a compact trie and read by memory mapping.

The first level holds every word with its count.  The second holds each word's successors: the
successors of one word lie side by side, sorted, and monotone pointers in Elias-Fano coding say
where each word's range begins.  A pair is looked up by finding the word and then searching its
own range.  Counts are quantised to two bytes, whatever their size.  What a word's stored successors leave of
its probability goes to all words by their frequency, so probabilities add up to one.

Both levels are cut by ranges of word fingerprints into files that Spark tasks write and map.
Pairs seen once are kept too: they are much of what is known about rare phrases.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from casebook.llm.elias_fano import EliasFano, search
from casebook.session import shared_folder, stored
from casebook.llm.words import U64, Words, mix, text_blocks

DISCOUNT = 0.75
#: A pair's fingerprint: 36 bits of the word before, then 28 bits that tell its successors apart.
SUCCESSOR_BITS = 28
#: Ends every text, and stands before every text's first word.
END = mix(np.array([1], U64))[0]
#: Quantised counts grow by 0.1 % a step, so that two bytes hold any count.
_STEP = np.log(1.001)
_FILES = "low long, high long, path string, size long, total double"


def tokens_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of a block, and where each text's begin; an end closes each text."""
    words = Words(data, bounds, lower=True)
    first = words.first + np.arange(len(bounds))
    tokens = np.full(first[-1], END, U64)
    tokens[np.arange(len(words.hash)) + words.text] = words.hash
    return tokens, first


def pair_keys(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    bits = U64(SUCCESSOR_BITS)
    return (before >> bits << bits) | (tokens >> (U64(64) - bits))


def _signed(keys: np.ndarray) -> np.ndarray:
    """As signed numbers of the same order, which is what Spark sorts by."""
    return (keys ^ U64(1 << 63)).view(np.int64)


def _unsigned(keys: np.ndarray) -> np.ndarray:
    return keys.view(U64) ^ U64(1 << 63)


def _counter(pairs: bool):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in text_blocks(batch.column("text")):
                tokens, _ = tokens_of(data, bounds)
                found = pair_keys(np.append(END, tokens[:-1]), tokens) if pairs else tokens
                keys, n = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_signed(keys)), pa.array(n.astype(np.int32))], ["key", "n"]
                )

    return count


def _save(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """Write each array to a file of its own; the name is new for each attempt of a task."""
    path = f"{folder}/{uuid.uuid4().hex}"
    files, name = fs.FileSystem.from_uri(path)
    files.create_dir(name, recursive=True)
    for key, values in arrays.items():
        file = io.BytesIO()
        np.save(file, values)
        with files.open_output_stream(f"{name}/{key}.npy") as out:
            out.write(file.getbuffer())
    return path


def _load(path: str, key: str) -> np.ndarray:
    """Map a local or mounted file into memory; read it from any other store."""
    files, name = fs.FileSystem.from_uri(path)
    if isinstance(files, fs.LocalFileSystem):
        return np.load(f"{name}/{key}.npy", mmap_mode="r")
    with files.open_input_file(f"{name}/{key}.npy") as file:
        return np.load(io.BytesIO(file.read()))


def _writer(folder: str, pairs: bool):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("key").to_numpy(), b.column("n").to_numpy()) for b in batches if len(b)]
        if not parts:
            return
        keys, n = _unsigned(np.concatenate([k for k, _ in parts])), np.concatenate([n for _, n in parts])
        bounds, total = _signed(keys[[0, -1]]), float(n.sum())
        if pairs:
            words = keys >> U64(SUCCESSOR_BITS)
            new = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
            code = np.rint(np.log(n) / _STEP).astype(np.uint16)
            words_low, words_high, words_ones = EliasFano.encode(words[new] - words[0]).arrays()
            low, high, ones = EliasFano.encode(np.append(new, len(keys))).arrays()
            arrays = {
                "successors": (keys & U64((1 << SUCCESSOR_BITS) - 1)).astype(np.uint32),
                "codes": code,
                "stored": np.add.reduceat(np.exp(code * _STEP) - DISCOUNT, new).astype(np.float32),
                "words_low": words_low,
                "words_high": words_high,
                "words_ones": words_ones,
                "pointers_low": low,
                "pointers_high": high,
                "pointers_ones": ones,
            }
        else:
            arrays = {"words": keys, "counts": n}
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(bounds[:1]),
                pa.array(bounds[1:]),
                pa.array([_save(folder, arrays)]),
                pa.array([len(keys)], pa.int64()),
                pa.array([total]),
            ],
            ["low", "high", "path", "size", "total"],
        )

    return write


def _level(docs: DataFrame, folder: str, pairs: bool) -> list[Row]:
    """Count, sort and write one level; returns one row for each of its files."""
    counts = docs.mapInArrow(_counter(pairs), "key long, n int").groupBy("key").agg(F.sum("n").alias("n"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # All successors of a word go to one file.
    order = F.shiftright("key", SUCCESSOR_BITS) if pairs else F.col("key")
    counts = stored(counts, "ngrams")
    files = counts.repartitionByRange(tasks, order).sortWithinPartitions("key")
    return stored(files.mapInArrow(_writer(folder, pairs), _FILES), "ngram-files").orderBy("low").collect()


class LanguageModel:
    """A trained model: where its files are, and the corpus totals."""

    def __init__(self, words: list[Row], pairs: list[Row]):
        self.words, self.pairs = words, pairs
        self.train_tokens = int(sum(row.total for row in words))
        self.vocabulary = sum(row.size for row in words)

    def _each(self, files: list[Row], keys: np.ndarray) -> Iterator[tuple[Row, slice]]:
        """The files that cover some of the sorted ``keys``, with those keys' places."""
        lows = _unsigned(np.array([row.low for row in files], np.int64))
        starts = np.append(np.searchsorted(keys, lows), len(keys))
        for row, begin, end in zip(files, starts, starts[1:]):
            if begin < end:
                yield row, slice(begin, end)

    def word_counts(self, words: np.ndarray) -> np.ndarray:
        """How often the training texts have each of the sorted ``words``."""
        counts = np.zeros(len(words), np.int64)
        for row, part in self._each(self.words, words):
            known = _load(row.path, "words")
            at = np.minimum(np.searchsorted(known, words[part]), len(known) - 1)
            counts[part] = np.where(known[at] == words[part], _load(row.path, "counts")[at], 0)
        return counts

    def pair_counts(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For sorted pairs: the pair's discounted count, and its first word's in all pairs."""
        counts, totals = np.zeros(len(keys)), np.zeros(len(keys))
        bits = U64(SUCCESSOR_BITS)
        files = [Row(low=int(_signed(_unsigned(np.array([r.low])) >> bits << bits)[0]), path=r.path) for r in self.pairs]
        for row, part in self._each(files, keys):
            load = lambda *names: [_load(row.path, name) for name in names]
            words = keys[part] >> bits
            new = np.append(True, words[1:] != words[:-1])
            wanted = words[new] - (_unsigned(np.array([row.low])) >> bits)
            word = EliasFano(*load("words_low", "words_high", "words_ones")).find(wanted)
            pointers = EliasFano(*load("pointers_low", "pointers_high", "pointers_ones"))
            known = word >= 0
            begin, end = np.zeros(len(word), np.int64), np.zeros(len(word), np.int64)
            begin[known], end[known] = pointers.get(word[known]), pointers.get(word[known] + 1)
            successors, codes, stored_ = load("successors", "codes", "stored")
            of = np.cumsum(new) - 1
            sought = (keys[part] & U64((1 << SUCCESSOR_BITS) - 1)).astype(np.uint32)
            at = search(successors, begin[of], end[of], sought)
            found = at >= 0
            part_counts = np.zeros(len(at))
            part_counts[found] = np.exp(codes[at[found]] * _STEP) - DISCOUNT
            counts[part] = part_counts
            totals[part] = np.where(known, stored_[word], 0)[of]
        return counts, totals

    def probabilities(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each token in a row of texts that starts after an end: its count in the training
        texts, its probability alone, and that after the token before it."""
        words, at = np.unique(np.append(END, tokens), return_inverse=True)
        counts = self.word_counts(words)[at]
        single = (counts[1:] + 0.5) / (self.train_tokens + 0.5 * (self.vocabulary + 1))
        before = np.append(END, tokens[:-1])
        pairs, pair_at = np.unique(pair_keys(before, tokens), return_inverse=True)
        seen, total = self.pair_counts(pairs)
        seen, total = seen[pair_at], total[pair_at]
        # Rounded counts may exceed the word's own a little.
        context = np.maximum(np.maximum(counts[:-1], total + DISCOUNT), 1)
        return counts[1:], single, (seen + (context - total) * single) / context

    def score(self, data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        """Tokens, known tokens and log10 probabilities of a block of texts."""
        tokens, first = tokens_of(data, bounds)
        counts, single, after = self.probabilities(tokens)
        add = lambda values: np.add.reduceat(values, first[:-1])
        return {
            "n_tokens": np.diff(first),
            "n_known": add((counts > 0).astype(np.int64)),
            "base_score": add(np.log10(single)),
            "score": add(np.log10(after)),
        }


def train(docs: DataFrame, text_col: str = "text", folder: str | None = None) -> LanguageModel:
    """Learn from all texts of ``docs``; the files go under ``folder``, which all executors reach."""
    folder = folder or shared_folder(docs, "language-model")
    texts = docs.select(F.col(text_col).alias("text"))
    return LanguageModel(_level(texts, folder, False), _level(texts, folder, True))


def score_texts(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of each text: one row for each input row.

    Columns: the id, ``n_tokens`` (words and an end), ``n_known`` (tokens that the training texts
    have), ``train_tokens``, ``base_score`` by single words and ``score`` by the model.  Words are
    runs without white space, A-Z in lower case.  Null and empty texts have only their end.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in text_blocks(batch.column("text")):
                found = model.score(data, bounds)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").slice(rows.start, len(bounds) - 1), *map(pa.array, found.values())],
                    ["key", *found],
                )

    key_type = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
        .mapInArrow(score, f"key {key_type}, n_tokens long, n_known long, base_score double, score double")
        .select(
            F.col("key").alias(id_col),
            "n_tokens",
            "n_known",
            F.lit(model.train_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
        )
    )
