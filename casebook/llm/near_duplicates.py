"""Near duplicates: documents whose word shingles are at least 80 % the same.

Signatures from :mod:`casebook.llm.dart_minhash` are cut into bands.  Documents that share a
band are compared with one centre of it, exactly, on their shingles; each band picks its centre
by an order of its own, so that similar documents meet under many centres and no group is ever
expanded into all its pairs.  Where that leaves a band's members in several classes, as with many
texts on one template, an exact join on rare shingles finds the similar pairs between them; texts
of a large family are joined by how they differ from one of it, since their shingles are the same.
Classes are the connected components of the links found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from casebook.llm.components import connected_components
from casebook.llm.dart_minhash import band_keys, signatures
from casebook.session import stored
from casebook.llm.words import PUNCTUATION, U64, Words, mix, text_blocks

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 28 bands of 5 miss a pair of similarity 0.8 once in 70,000 times.
BANDS, BAND_ROWS = 28, 5
#: Shingles are ordered by how often their bucket occurs; this only affects speed.
BUCKET_BITS = 21
#: Up to so many texts with a rare shingle are compared by it alone; this only affects speed.
FEW_TEXTS = 16
#: Where ranges of how many differences a text has begin, each a tenth wider than the one before.
RANGES = np.unique(np.floor(1.1 ** np.arange(230))).astype(np.int64)
DIFFERENCES = pa.schema(
    [(name, pa.int64()) for name in ("centre", "node", "root", "core_root")]
    + [("similar", pa.bool_()), ("size", pa.int32()), ("need", pa.float64())]
    + [("early", pa.list_(pa.int64())), ("early_left", pa.list_(pa.int32()))]
    + [("late", pa.list_(pa.int64())), ("late_left", pa.list_(pa.int32()))]
)


def shingle_units(
    data: np.ndarray, bounds: np.ndarray, size: int, by_count: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the units of weight of each text's shingles, and the text of each.

    A shingle weighs 1, or with ``by_count`` as much as it occurs.  A text of fewer words than
    a shingle is one shingle.
    """
    words = Words(data, bounds, PUNCTUATION, lower=True)
    begin = words.windows(size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    begin, end = (
        np.concatenate([begin, words.first[short]]),
        np.concatenate([begin + size, words.first[short + 1]]),
    )
    text = words.text[begin]
    shingle = words.sums().of(begin, end)
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingle[1:] != shingle[:-1]) | (text[1:] != text[:-1])
    if not by_count:
        return shingle[new], text[new]
    start = np.flatnonzero(new)
    nth = np.arange(len(text)) - np.repeat(start, np.diff(np.append(start, len(text))))
    return mix(shingle + nth.astype(U64)), text


def _signer(size: int, by_count: bool):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in text_blocks(batch.column("text")):
                texts = len(bounds) - 1
                units, owner = shingle_units(data, bounds, size, by_count)
                node = np.zeros(texts, U64)
                np.add.at(node, owner, mix(units + U64(1)))
                keys = band_keys(signatures(units, owner, texts, BANDS * BAND_ROWS), BAND_ROWS)
                part = batch.slice(rows.start, texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_key"),
                        part.column("row_key"),
                        pa.array(node.view(np.int64), mask=np.bincount(owner, minlength=texts) == 0),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(0, keys.size + 1, BANDS, np.int32)),
                            pa.array(keys.ravel().view(np.int64)),
                        ),
                    ],
                    ["doc_key", "row_key", "node", "bands"],
                )

    return sign


def _packer(size: int, by_count: bool):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in text_blocks(batch.column("text")):
                texts = len(bounds) - 1
                units, owner = shingle_units(data, bounds, size, by_count)
                short = (units >> U64(32)).astype(np.uint32)
                first = np.searchsorted(owner, np.arange(texts + 1))
                sets = [np.unique(short[a:b]).tobytes() for a, b in zip(first, first[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").slice(rows.start, texts), pa.array(sets, pa.binary())],
                    ["node", "units"],
                )

    return pack


@F.pandas_udf(T.DoubleType())
def _jaccard(left: pd.Series, right: pd.Series) -> pd.Series:
    found = []
    for a, b in zip(left, right):
        a, b = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
        both = np.sort(np.concatenate([a, b]))
        shared = int((both[1:] == both[:-1]).sum())
        found.append(shared / max(1, len(both) - shared))
    return pd.Series(found, dtype="float64")


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    for batch in batches:
        for units in batch.column("units"):
            counts[np.frombuffer(units.as_py(), np.uint32) >> (32 - BUCKET_BITS)] += 1
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def _rare_shingles(frequency: np.ndarray, similarity: float):
    """Those of each text's shingles, rarest first, of which it shares one with any similar text."""

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            sets = [np.frombuffer(units.as_py(), np.uint32) for units in batch.column("units")]
            sizes = np.array([len(units) for units in sets])
            units, text = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            order = np.lexsort((units, frequency[units >> (32 - BUCKET_BITS)], text))
            size = sizes[text]
            left = size - (np.arange(len(units)) - np.repeat(np.cumsum(sizes) - sizes, sizes))
            kept = np.flatnonzero(left >= similarity * size - 1e-6)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("node").take(pa.array(text[kept])),
                    batch.column("root").take(pa.array(text[kept])),
                    pa.array(units[order][kept].astype(np.int64)),
                    pa.array(size[kept].astype(np.int32)),
                    pa.array(left[kept].astype(np.int32)),
                ],
                ["node", "root", "shingle", "size", "left"],
            )

    return rare


def _differences(frequency: np.ndarray, similarity: float):
    """Keys under which similar texts meet by how they differ from a text of their family.

    Two texts differ from each other in just what sets one of them, but not both, apart from the
    centre.  So unless one is similar to the centre, similar texts share some of their differences,
    and share one early when these are in one order.  Of two texts, the one closer to the centre
    has ``early`` keys, made for each range of differences that the other, with ``late`` keys, can have.
    """
    part = (1 - similarity) / (1 + similarity)

    def keys(centre: int, elements: np.ndarray, ranges: np.ndarray) -> np.ndarray:
        return mix(mix(elements.astype(U64) + (ranges.astype(U64) << U64(32))) ^ U64(centre % 2**64)).view(np.int64)

    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                own, core = np.frombuffer(row["units"], np.uint32), np.frombuffer(row["core"], np.uint32)
                often = lambda units: np.exp2(frequency[units >> (32 - BUCKET_BITS)].astype(np.float64))
                extra = np.setdiff1d(own, core, assume_unique=True)
                lacking = np.setdiff1d(core, own, assume_unique=True)
                # About how many texts of the family have each difference: rare ones come first.  Some
                # texts lack even what is most common.
                family = np.quantile(often(core), 0.9) if len(core) else 0
                lack = np.maximum(1.1 * family - often(lacking), 0.1 * family)
                differences = np.concatenate([extra, lacking])
                differences = differences[np.lexsort((differences, np.concatenate([often(extra), lack])))]
                size, shared = len(differences), len(own) - len(extra)
                # No similar text differs in more than this.
                most = (1 - similarity) / similarity * len(own) + 1e-6
                late = np.arange(min(size, int(most) + 1))
                first, last = np.searchsorted(RANGES, [size, size + most], "right") - 1
                ranges = np.arange(first, last + 1)
                reach = np.floor((size - np.maximum(RANGES[ranges], size) + most) / 2).astype(int) + 1
                reach = np.clip(reach, 0, size)
                early = np.arange(reach.sum()) - np.repeat(np.cumsum(reach) - reach, reach)
                found.append(
                    {
                        "centre": row["centre"],
                        "node": row["node"],
                        "root": row["root"],
                        "core_root": row["core_root"],
                        "similar": shared / max(1, len(own) + len(core) - shared) >= similarity,
                        "size": size,
                        "need": (size - part * len(own)) / 2,
                        "early": keys(row["centre"], differences[early], np.repeat(ranges, reach)),
                        "early_left": size - early,
                        "late": keys(row["centre"], differences[late], np.full(len(late), first)),
                        "late_left": size - late,
                    }
                )
            yield pa.RecordBatch.from_pylist(found, DIFFERENCES)

    return differ


def _candidates(early: DataFrame, late: DataFrame) -> DataFrame:
    """Pairs of texts of different classes that share enough keys to be similar.

    Rows have a ``key`` of a text, how many of its ``size`` elements are ``left`` from there, and
    what it adds to the ``need`` of shared ones.  The text of less size is found by ``early`` rows.
    """
    enough = lambda shared: shared >= F.col("need_a") + F.col("need_b") - 1e-6
    least = F.least("left_a", "left_b")
    sides = lambda rows, side: rows.groupBy("key", F.col("root").alias(f"root_{side}")).agg(
        F.min("need").alias(f"need_{side}"), F.max("left").alias(f"left_{side}")
    )
    meeting = (
        sides(early, "a").join(sides(late, "b"), "key")
        .filter((F.col("root_a") != F.col("root_b")) & enough(least))
        .select("key", "root_a", "root_b")
    )
    named = lambda rows, side: rows.select(
        "key", *(F.col(c).alias(f"{c}_{side}") for c in ("centre", "node", "root", "size", "need", "left"))
    )
    return (
        meeting.join(named(early, "a"), ["key", "root_a"])
        .join(named(late, "b").drop("centre_b"), ["key", "root_b"])
        .filter((F.struct("size_a", "node_a") < F.struct("size_b", "node_b")) & enough(least))
        .groupBy("centre_a", "node_a", "node_b", "root_a", "root_b", "need_a", "need_b")
        .agg((F.count("*") + F.min(least) - 1).alias("most"))
        .filter(enough(F.col("most")))
        .select("node_a", "node_b", "root_a", "root_b")
    )


def links_between_classes(texts: DataFrame, similarity: float) -> DataFrame:
    """Pairs of classes, as ``a`` and ``b``, that connect all classes with similar texts.

    ``texts`` has columns ``node``, ``root`` (its class) and ``units``.  With each text's
    shingles in one order, the first that two texts share has all others behind it in both, so
    what is ``left`` from there bounds how similar they are.  Where many texts share a shingle,
    as on one template, they are compared with one of them and meet again by their differences
    from it.  Texts of one class never meet.
    """
    buckets = (
        texts.select("units").mapInArrow(_bucket_counts, "bucket long, n long")
        .groupBy("bucket").agg(F.sum("n").alias("n")).filter("n > 1").toArrow()
    )
    frequency = np.zeros(1 << BUCKET_BITS, np.float16)
    frequency[buckets["bucket"].to_numpy()] = np.log2(buckets["n"].to_numpy())
    rare = stored(
        texts.select("node", "root", "units").mapInArrow(
            _rare_shingles(frequency, similarity), "node long, root long, shingle long, size int, left int"
        ),
        "rare-shingles",
    )
    # The text with the fewest rare shingles of its own is closest to what all have in common.
    groups = (
        rare.groupBy("shingle")
        .agg(
            F.count("*").alias("texts"),
            F.min("root").alias("low"),
            F.max("root").alias("high"),
            F.min(F.struct(F.col("size") - F.col("left"), "node"))["node"].alias("centre"),
        )
        .filter("low != high")
        .select("shingle", "centre", "texts")
    )
    shared = stored(rare.join(groups, "shingle"), "shared-shingles")
    # Similar texts share at least this part of the sum of their sizes.
    part = similarity / (1 + similarity)
    few = shared.filter(F.col("texts") <= FEW_TEXTS).select(
        F.col("shingle").alias("key"), F.lit(0).alias("centre"), "node", "root", "size", "left",
        (part * F.col("size")).alias("need"),
    )
    # The shorter text of a pair has the shared shingle even earlier.
    pairs = _candidates(few.filter(F.col("left") >= 2 * F.col("need") - 1e-6), few)

    units = lambda node, sets: texts.select(F.col("node").alias(node), F.col("units").alias(sets))
    family = shared.filter(F.col("texts") > FEW_TEXTS).select("centre", "node", "root").distinct()
    cores = texts.select(F.col("node").alias("centre"), F.col("root").alias("core_root"), F.col("units").alias("core"))
    apart = stored(
        family.join(units("node", "units"), "node").join(cores, "centre")
        .mapInArrow(_differences(frequency, similarity), from_arrow_schema(DIFFERENCES)),
        "differences",
    )
    # Classes that a centre connects are one from here on, so that their texts don't meet.
    met = apart.filter("similar").select(F.col("root").alias("a"), F.col("core_root").alias("b"))
    merged = connected_components(met).toDF("root", "merged")
    rooted = apart.join(merged, "root", "left").withColumn("root", F.coalesce("merged", "root"))
    keyed = lambda side: rooted.select(
        "centre", "node", "root", "size", "need",
        F.explode(F.arrays_zip(F.col(side).alias("key"), F.col(f"{side}_left").alias("left"))).alias("at"),
    ).select("*", "at.key", "at.left").drop("at")
    pairs = pairs.union(_candidates(keyed("early"), keyed("late"))).distinct()
    return (
        pairs.join(units("node_a", "units_a"), "node_a").join(units("node_b", "units_b"), "node_b")
        .filter(_jaccard("units_a", "units_b") >= similarity)
        .select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
        .union(met)
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    by_count: bool = False,
) -> DataFrame:
    """Each document's class of near duplicates: one row for each input row.

    Columns: the id, ``row_key`` (a fingerprint of id and text), ``class_id`` (the lowest id in
    the class) and ``keeper``, true for the one document that may stand for its class.  Words
    are runs of letters and digits in lower case.  ``by_count`` weighs a shingle by how often
    it occurs.  Null and wordless texts are no copies of each other and stand alone; a null id
    is the last choice for a keeper; repeated rows share a ``row_key`` and are all keepers or
    none.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    keyed = docs.select(
        F.col(id_col).alias("doc_key"),
        F.xxhash64(id_col, text_col).alias("row_key"),
        F.col(text_col).alias("text"),
    )
    signed = stored(
        keyed.mapInArrow(
            _signer(shingle_words, by_count),
            f"doc_key {id_type}, row_key long, node long, bands array<long>",
        ),
        "signatures",
    )
    # Texts with the same shingles are one node, so exact copies never meet in a band.
    first = F.min(F.struct(F.isnull("doc_key").alias("unnamed"), "doc_key", "row_key"))
    nodes = signed.filter("node is not null").groupBy("node")
    members = (
        nodes.agg(F.first("bands").alias("bands")).select("node", F.explode("bands").alias("band"))
    )
    centres = (
        members.groupBy("band")
        .agg(
            F.min(F.struct(F.xxhash64("band", "node").alias("order"), "node"))["node"].alias("centre"),
            F.count("*").alias("size"),
        )
        .filter("size > 1")
        .select("band", "centre")
    )
    met = stored(
        members.join(centres, "band").filter("node != centre").select("node", "centre").distinct(),
        "met",
    )
    leaders = nodes.agg(first.alias("first")).select("node", "first.row_key")
    needed = met.select("node").union(met.select("centre")).distinct().join(leaders, "node")
    units = stored(
        keyed.select("row_key", "text")
        .join(needed, "row_key")
        .select("node", "text")
        .mapInArrow(_packer(shingle_words, by_count), "node long, units binary")
        .dropDuplicates(["node"]),
        "units",
    )
    compared = stored(
        met.join(units, "node")
        .join(units.select(F.col("node").alias("centre"), F.col("units").alias("other")), "centre")
        .select("node", "centre", (_jaccard("units", "other") >= similarity).alias("similar")),
        "compared",
    )
    roots = connected_components(
        compared.filter("similar").select(F.col("node").alias("a"), F.col("centre").alias("b"))
    )
    # A pair that no centre links shares a band whose centre is in another class than one of them.
    apart = (
        compared.filter("not similar")
        .join(roots, "node", "left")
        .join(roots.toDF("centre", "centre_root"), "centre", "left")
        .filter(F.coalesce("root", "node") != F.coalesce("centre_root", "centre"))
        .select("centre")
        .distinct()
    )
    open_nodes = compared.join(apart, "centre").select("node").union(apart).distinct()
    unsettled = stored(
        units.join(open_nodes, "node")
        .join(roots, "node", "left")
        .select("node", F.coalesce("root", "node").alias("root"), "units"),
        "unsettled",
    )
    merged = connected_components(links_between_classes(unsettled, similarity))
    rooted = (
        signed.select("doc_key", "row_key", "node")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
        .join(merged.toDF("root", "merged"), "root", "left")
    )
    # A wordless text is a class of its own, under its row's key.
    placed = rooted.withColumn("root", F.coalesce("merged", "root", "row_key"))
    classes = placed.groupBy("root").agg(first.alias("first"))
    return placed.join(classes, "root").select(
        F.col("doc_key").alias(id_col),
        "row_key",
        F.col("first.doc_key").alias("class_id"),
        (F.col("row_key") == F.col("first.row_key")).alias("keeper"),
    )
