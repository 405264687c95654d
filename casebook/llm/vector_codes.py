"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Components are whole numbers, so codebooks and codes do not depend on how rows are dealt to tasks
or in which order sums are taken.  Distances come from a matrix product that is exact although
BLAS computes in doubles: whole numbers are broken into limbs so short that no sum of their
products reaches 2**53, and the products are put together again in 64-bit integers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.session import stored

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096


@dataclass
class VectorCodes:
    """``codes`` has a row for each vector; ``codebooks`` is by part, entry and position."""

    codes: DataFrame
    codebooks: np.ndarray


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Doubles whose sum, the i-th times ``2**(i * bits)``, is ``values``: as many as are needed."""
    found = []
    while not found or np.any(values != 0):
        # The sign goes with each limb, so that small negative numbers stay short.
        low = np.sign(values) * (np.abs(values) & ((1 << bits) - 1))
        found.append(low.astype(np.float64))
        values = (values - low) // (1 << bits)
    return found


def exact_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right`` of 64-bit integers through BLAS; exact where the result fits 64 bits."""
    bits = (53 - math.ceil(math.log2(max(2, left.shape[-1])))) // 2
    total = np.zeros(np.broadcast_shapes(left.shape[:-2], right.shape[:-2]) + (1, 1), np.int64)
    rights = limbs(right, bits)
    for i, a in enumerate(limbs(left, bits)):
        for j, b in enumerate(rights):
            total = total + ((a @ b).astype(np.int64) << (bits * (i + j)))
    return total


def nearest(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each part's nearest entry; the first one of equals.

    ``vectors`` is by part, row and position.
    """
    lengths = np.square(codebooks).sum(2)[:, None, :]
    distances = lengths - 2 * exact_product(vectors, codebooks.transpose(0, 2, 1))
    codes = distances.argmin(2)
    least = np.take_along_axis(distances, codes[..., None], 2)[..., 0]
    return codes, least + np.square(vectors).sum(2)


def _scaler(parts: int, scale: int):
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            ends = vectors.offsets.to_numpy()
            values = vectors.values.to_numpy(zero_copy_only=False)[ends[0] : ends[-1]]
            numbers = np.floor(values.astype(np.float64) * scale)
            sizes = np.diff(ends)
            if len(sizes) and (np.any(sizes != sizes[0]) or sizes[0] == 0 or sizes[0] % parts):
                raise ValueError(f"vectors need one length, a multiple of {parts}")
            # Squares of differences of two such numbers, summed over a vector, fit 63 bits.
            if len(numbers) and np.abs(numbers).max() >= math.sqrt(2**61 / sizes[0]):
                raise ValueError("a vector's component is too large for exact distances")
            packed = numbers.astype("<i4").tobytes()
            width = 4 * int(sizes[0]) if len(sizes) else 0
            rows = [packed[i : i + width] for i in range(0, len(packed), max(width, 1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(rows, pa.binary())], ["row", "vector"]
            )

    return whole


def _unpacked(column: pa.Array, parts: int) -> np.ndarray:
    """Packed vectors as integers by part, row and position."""
    values = np.frombuffer(b"".join(column.to_pylist()), "<i4").astype(np.int64)
    return values.reshape(len(column), parts, -1).transpose(1, 0, 2)


def _totals(codebooks: np.ndarray):
    """Counts and sums of the parts nearest to each entry: one row for each number of a task."""
    parts, entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            if len(batch):
                vectors = _unpacked(batch.column("vector"), parts)
                chosen = nearest(vectors, codebooks)[0][:, None, :] == np.arange(entries)[:, None]
                counted = np.concatenate([vectors, np.ones_like(vectors[..., :1])], 2)
                total += exact_product(chosen.astype(np.int64), counted)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(slots), pa.array(total.ravel()[slots])], ["slot", "total"]
        )

    return add


def _coder(codebooks: np.ndarray):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                codes, errors = nearest(_unpacked(batch.column("vector"), len(codebooks)), codebooks)
                written = [row.tobytes() for row in codes.T.astype(np.uint8)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), pa.array(written, pa.binary()), pa.array(errors.sum(0))],
                    ["row", "code", "error"],
                )

    return code


def compress_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    keep: Sequence[str] = (),
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> VectorCodes:
    """Codes of all vectors and the codebooks they refer to.

    A component becomes the whole number below ``scale`` times itself.  Each of the ``parts``
    of a vector has its own codebook of at most 256 entries, which starts as that part of the
    vectors with the lowest ids and moves to the mean (rounded down) of the parts nearest to it
    ``rounds`` times.  ``codes`` has the id, the columns in ``keep``, ``code`` (a byte for each
    part) and ``error``, the squared distance to the entries that the code names.

    Rows whose vector is null or has a null, infinite or undefined component are left out.  A
    null id comes first; rows that share an id are all coded, and start codebooks in order of
    their vectors.  A table with fewer vectors than entries has as many entries, an empty one
    none and no codes.  Vectors of different lengths, and components so large that distances
    do not fit 64 bits, are errors.
    """
    spark = vectors.sparkSession
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf))
    rows = vectors.filter(F.col(vector_col).isNotNull() & F.forall(vector_col, finite)).select(
        F.struct(F.col(id_col).alias("id"), *(F.col(c).alias(f"kept_{c}") for c in keep)).alias("row"),
        F.col(vector_col).alias("vector"),
    )
    row_type = rows.schema["row"].dataType.simpleString()
    whole = stored(rows.mapInArrow(_scaler(parts, scale), f"row {row_type}, vector binary"), "vectors")
    first = whole.orderBy("row.id", "vector").limit(entries).select("vector").toArrow()["vector"]
    codebooks = np.zeros((parts, 0, 0), np.int64)
    if len(first):
        codebooks = np.ascontiguousarray(_unpacked(first.combine_chunks(), parts))
        for _ in range(rounds):
            sums = (
                whole.select("vector")
                .mapInArrow(_totals(codebooks), "slot long, total long")
                .groupBy("slot")
                .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
                .collect()
            )
            codebooks = _moved(codebooks, {row.slot: int(row.total) for row in sums})
    coded = whole.mapInArrow(_coder(codebooks), f"row {row_type}, code binary, error long")
    kept = [F.col("row.id").alias(id_col), *(F.col(f"row.kept_{c}").alias(c) for c in keep)]
    return VectorCodes(coded.select(*kept, "code", "error"), codebooks)


def _moved(codebooks: np.ndarray, totals: dict[int, int]) -> np.ndarray:
    """Each entry at the rounded-down mean of its parts; an entry without parts stays."""
    parts, entries, width = codebooks.shape
    moved = codebooks.copy()
    for part in range(parts):
        for entry in range(entries):
            at = (part * entries + entry) * (width + 1)
            if count := totals.get(at + width, 0):
                moved[part, entry] = [totals.get(at + i, 0) // count for i in range(width)]
    return moved
