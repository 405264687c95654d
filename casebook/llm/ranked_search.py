"""The documents that match each query best, by rare shared terms (BM25 in whole numbers).

A task gives the documents of a block Bloom signatures, kept as slices: one row of bits for each
position of the signatures, with a bit for each document.  The slices of a query's term show which
documents may hold it, never too few.  Adding up the weights of the slices bounds every document's
score from above, and only documents whose bound reaches the query's best ones so far are scored
from their words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.llm.words import PUNCTUATION, U64, Words, mix, text_blocks

BEST = 10
#: Queries are searched for in blocks of about this much text.
QUERY_BYTES = 1 << 18
#: Positions of a signature for each distinct term, and how many of them a term sets.
BITS_A_TERM, HASHES = 16, 3
#: Numbers in a task's table of query terms by documents.
TABLE_SIZE = 1 << 22
#: Rankings of a query are merged in this many groups first, so that no task gets them all.
MERGE_GROUPS = 64


@dataclass
class Queries:
    """``terms`` are sorted fingerprints; query i has ``term`` and ``times`` from ``first[i]`` on."""

    ids: pa.Array
    terms: np.ndarray
    term: np.ndarray
    times: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, texts: pa.Array) -> Queries:
        """Queries with at least one term."""
        found = [np.zeros(0, U64)]
        owner = [np.zeros(0, np.int64)]
        for rows, data, bounds in text_blocks(texts):
            words = Words(data, bounds, PUNCTUATION, lower=True)
            found.append(words.hash)
            owner.append(words.text + rows.start)
        terms, term = np.unique(np.concatenate(found), return_inverse=True)
        pairs, times = np.unique(
            np.concatenate(owner) * max(1, len(terms)) + term, return_counts=True
        )
        owner, term = np.divmod(pairs, max(1, len(terms)))
        asked, first = np.unique(owner, return_index=True)
        return cls(ids.take(pa.array(asked)), terms, term, times, np.append(first, len(term)))

    def number(self, words: np.ndarray) -> np.ndarray:
        """The number of each word among the terms, or -1."""
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[at] == words, at, -1)


class Slices:
    """Bloom signatures of documents by position: which of them may hold a term."""

    def __init__(self, terms: np.ndarray, owner: np.ndarray, documents: int, size: int):
        self._size, self._documents = U64(size), documents
        bits = np.zeros((size, documents), bool)
        for position in self._positions(terms):
            bits[position, owner] = True
        self._rows = np.packbits(bits, axis=1)

    def _positions(self, terms: np.ndarray) -> Iterator[np.ndarray]:
        return ((mix(terms + U64(i)) % self._size).astype(np.int64) for i in range(HASHES))

    def may_hold(self, terms: np.ndarray) -> np.ndarray:
        """By term and document, 1 where all of the term's bits are set."""
        rows = np.bitwise_and.reduce([self._rows[at] for at in self._positions(terms)])
        return np.unpackbits(rows, axis=1, count=self._documents)


def saturation(times: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term that occurs so often counts for in a text of so relative a length, times 10**6."""
    return (10**9 * times) // (1000 * times + 8 * length)


class Block:
    """The documents of a block with their distinct terms, shortest documents first."""

    def __init__(self, words: Words, n_documents: int, n_terms: int):
        keys = mix(words.hash ^ mix(words.text.astype(U64) + U64(1)))
        order = np.argsort(keys)
        keys = keys[order]
        start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        self._keys, self._times = keys[start], np.diff(np.append(start, len(keys)))
        self._term, self._owner = words.hash[order[start]], words.text[order[start]]
        self.length = 100 - 75 + (75 * words.counts * n_documents) // max(1, n_terms)
        self._distinct = np.bincount(self._owner, minlength=len(words.counts))
        self._most = np.zeros(len(words.counts), np.int64)
        np.maximum.at(self._most, self._owner, self._times)

    def slabs(self, most: int) -> Iterator[np.ndarray]:
        """At most ``most`` documents of like size at a time; those without terms are left out."""
        order = np.argsort(self._distinct, kind="stable")
        order = order[self._distinct[order] > 0]
        level = np.log2(self._distinct[order]).astype(int) // 2
        for same in np.split(order, np.flatnonzero(np.diff(level)) + 1):
            yield from (same[i : i + most] for i in range(0, len(same), most))

    def bounds(self, queries: Queries, weight: np.ndarray, slab: np.ndarray) -> np.ndarray:
        """By query and document of the slab, a score that the true one does not exceed."""
        place = np.full(len(self._distinct), -1)
        place[slab] = np.arange(len(slab))
        mine = place[self._owner] >= 0
        size = int(BITS_A_TERM * self._distinct[slab].max())
        # A term that is not among the repeated ones occurs once at most.
        once = saturation(np.ones_like(slab), self.length[slab])
        more = saturation(self._most[slab], self.length[slab]) - once
        total = 0
        for chosen, worth in ((mine, once), (mine & (self._times > 1), more)):
            slices = Slices(self._term[chosen], place[self._owner[chosen]], len(slab), size)
            held = slices.may_hold(queries.terms)[queries.term] * weight[:, None]
            total = total + np.add.reduceat(held, queries.first[:-1], axis=0) * worth
        return total

    def scores(
        self, queries: Queries, weight: np.ndarray, query: np.ndarray, document: np.ndarray
    ) -> np.ndarray:
        """The scores of pairs of a query and a document, from how often each term occurs."""
        counts = queries.first[query + 1] - queries.first[query]
        pair = np.repeat(np.arange(len(query)), counts)
        at = np.arange(len(pair)) - np.repeat(np.cumsum(counts) - counts - queries.first[query], counts)
        whose = document[pair]
        keys = mix(queries.terms[queries.term[at]] ^ mix(whose.astype(U64) + U64(1)))
        found = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        times = np.where(self._keys[found] == keys, self._times[found], 0)
        gained = np.zeros(len(query), np.int64)
        np.add.at(gained, pair, weight[at] * saturation(times, self.length[whose]))
        return gained


class Rankings:
    """The best documents found so far for each query; equal scores stand in order of their keys."""

    def __init__(self, queries: int, best: int, key_type: pa.DataType):
        self._best = best
        self.least = np.ones(queries, np.int64)
        self.rows = pa.table(
            [pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], key_type)],
            ["query", "score", "key"],
        )

    def add(self, query: np.ndarray, score: np.ndarray, keys: pa.Array) -> None:
        new = pa.table([pa.array(query), pa.array(score), keys], self.rows.column_names)
        rows = pa.concat_tables([self.rows, new.filter(pa.array(score > 0))])
        rows = rows.sort_by([("query", "ascending"), ("score", "descending"), ("key", "ascending")])
        query = rows["query"].to_numpy()
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        self.rows = rows.filter(pa.array(rank < self._best)).combine_chunks()
        last = rank == self._best - 1
        self.least[query[last]] = rows["score"].to_numpy()[last]


def _counter(queries: Queries):
    """Documents, terms (-1 and -2) and the documents that hold each query term, of a task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(queries.terms) + 2, np.int64)
        for batch in batches:
            for _, data, bounds in text_blocks(batch.column("text")):
                words = Words(data, bounds, PUNCTUATION, lower=True)
                number = queries.number(words.hash)
                held = np.unique((words.text * len(total) + number)[number >= 0])
                total += np.bincount(held % len(total), minlength=len(total))
                total[-1] += np.count_nonzero(words.counts)
                total[-2] += len(words.hash)
        number = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(total[number])], ["number", "n"])

    return count


def _searcher(queries: Queries, weight: np.ndarray, n_documents: int, n_terms: int, best: int):
    most = max(1, TABLE_SIZE // len(queries.term))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings = None
        for batch in batches:
            keys = batch.column("key")
            rankings = rankings or Rankings(len(queries.ids), best, keys.type)
            for rows, data, bounds in text_blocks(batch.column("text")):
                words = Words(data, bounds, PUNCTUATION, lower=True)
                block = Block(words, n_documents, n_terms)

                def rescore(query: np.ndarray, document: np.ndarray) -> None:
                    for i in range(0, len(query), most):
                        some = query[i : i + most], document[i : i + most]
                        found = block.scores(queries, weight, *some)
                        rankings.add(some[0], found, keys.take(pa.array(rows.start + some[1])))

                for slab in block.slabs(most):
                    bounds_ = block.bounds(queries, weight, slab)
                    # The most promising ones first: what they reach excludes most of the others.
                    top = np.argsort(-bounds_, axis=1, kind="stable")[:, :best]
                    tried = np.zeros(bounds_.shape, bool)
                    np.put_along_axis(tried, top, True, axis=1)
                    for chosen in (tried, ~tried):
                        query, at = np.nonzero(chosen & (bounds_ >= rankings.least[:, None]))
                        rescore(query, slab[at])
        if rankings:
            found = rankings.rows
            number = found["query"].combine_chunks()
            yield from pa.table(
                [number, queries.ids.take(number), found["key"], found["score"]],
                ["query", "query_id", "key", "score"],
            ).to_batches()

    return search


def _search(docs: DataFrame, queries: Queries, id_type: str, best: int) -> DataFrame:
    """The best rows of ``docs`` (key, text) for queries that one machine holds."""
    counted = (
        docs.select("text").mapInArrow(_counter(queries), "number long, n long")
        .groupBy("number").agg(F.sum("n").alias("n")).collect()
    )
    total = {row.number: row.n for row in counted}
    n_terms, n_documents = (total.get(len(queries.terms) + i, 0) for i in range(2))
    rare = [
        math.floor(1000 * math.log((2 * n_documents + 2) / (2 * total.get(i, 0) + 1)))
        for i in range(len(queries.terms))
    ]
    weight = np.array(rare, np.int64)[queries.term] * queries.times
    key_type = docs.schema["key"].dataType.simpleString()
    ranked = docs.mapInArrow(
        _searcher(queries, weight, n_documents, n_terms, best),
        f"query long, query_id {id_type}, key {key_type}, score long",
    ).withColumn("part", F.pmod(F.xxhash64("key"), F.lit(MERGE_GROUPS)))
    order = [F.desc("score"), F.asc_nulls_last("key")]
    for group in (["query", "part"], ["query"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
        ranked = ranked.withColumn("rank", rank).filter(F.col("rank") <= best)
    return ranked.select("query_id", "rank", "key", "score")


def ranked_search(
    docs: DataFrame,
    queries: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
    best: int = BEST,
) -> DataFrame:
    """The ``best`` documents for each query: ``query_id``, ``rank``, ``key`` and ``score``.

    Terms are runs of letters and digits, of A to Z in lower case.  A term counts by how few
    documents hold it and how often it occurs, less in long documents.  Equal scores are ranked by
    document id, a null id last; documents that share no weighty term with a query are not listed.

    Null and wordless texts match nothing and are not counted as documents.  Repeated rows of
    documents are ranked each; repeated rows of queries are one query, while one id with several
    texts has a ranking for each.  Without documents or queries the result is empty.  Queries of
    any number are searched for in blocks that fit a task, each in two passes over the documents.
    """
    id_type = queries.schema[query_id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_id_col).alias("id"), F.col(query_text_col).alias("text")).distinct()
    n_bytes = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + n_bytes // QUERY_BYTES
    found = None
    for block in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow()
        some = Queries.of(*(rows[c].combine_chunks() for c in ("id", "text")))
        if len(some.ids):
            ranked = _search(texts, some, id_type, best)
            found = ranked if found is None else found.union(ranked)
    if found is None:
        key_type = texts.schema["key"].dataType.simpleString()
        schema = f"query_id {id_type}, rank int, key {key_type}, score long"
        found = docs.sparkSession.createDataFrame([], schema)
    return found
