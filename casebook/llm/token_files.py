"""Token ids of a corpus as raw binary shards with constant-time access by document id.

Documents are dealt by ranges of their id, so the shards one after the other hold the corpus
in ascending id order.  A shard is two files: ``.ids`` has nothing but the token ids, and
``.index`` a minimal perfect hash from document id to a slot with a stored fingerprint and the
document's place in the payload.  A table lists the shards.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casebook.llm.perfect_hash import PerfectHash
from casebook.session import shared_folder, stored
from casebook.llm.tokens import tokenizer_path, worker_tokens
from casebook.llm.words import U64, mix

END_ID = 2
_SHARD = (
    "shard int, path string, width int, first_id long, last_id long, n_docs long, n_tokens long"
)


def _keys(ids: np.ndarray) -> np.ndarray:
    return mix(ids.astype(np.int64).view(U64))


class TokenShard:
    """One shard, opened for reading by position or by document id."""

    def __init__(self, path: str, width: int):
        self._files, self._path = fs.FileSystem.from_uri(path)
        self._type = np.dtype(f"<u{width}")
        with self._files.open_input_file(f"{self._path}.index") as file:
            index = np.load(io.BytesIO(file.read()))
        #: Ids in order, which rows have one, and where each document begins in the payload.
        self.ids, self.known, self.offsets = index["ids"], index["known"], index["offsets"]
        self._hash = PerfectHash(index["widths"], index["bits"])
        self._prints, self._first, self._rows = index["prints"], index["first"], index["rows"]
        self._payload = self._files.open_input_file(f"{self._path}.ids")

    def locate(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first position and the number of documents for each id; 0 documents if absent."""
        keys = _keys(ids)
        slot = self._hash.find(keys)
        found = slot >= 0
        found[found] = self._prints[slot[found]] == (keys[found] >> U64(32)).astype(np.uint32)
        slot = np.where(found, slot, 0)
        if not len(self._first):
            return slot, slot
        return self._first[slot], np.where(found, self._rows[slot], 0)

    def read(self, position: int, count: int = 1) -> np.ndarray:
        """The token ids of ``count`` documents from ``position``."""
        begin, end = self.offsets[position], self.offsets[position + count]
        size = self._type.itemsize
        data = self._payload.read_at(int(end - begin) * size, int(begin) * size)
        return np.frombuffer(data, self._type)


def _index(ids: np.ndarray, known: np.ndarray, counts: np.ndarray) -> bytes:
    distinct, first, rows = np.unique(ids[known], return_index=True, return_counts=True)
    first += np.argmax(known) if len(distinct) else 0
    keys = _keys(distinct)
    hashed = PerfectHash.build(keys)
    slot = hashed.find(keys)
    order = np.empty(len(slot), np.int64)
    order[slot] = np.arange(len(slot))
    file = io.BytesIO()
    np.savez(
        file,
        ids=ids,
        known=known,
        offsets=np.concatenate([[0], np.cumsum(counts)]).astype(np.int64),
        widths=hashed.widths,
        bits=hashed.packed,
        prints=(keys[order] >> U64(32)).astype(np.uint32),
        first=first[order],
        rows=rows[order],
    )
    return file.getvalue()


def write_token_files(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
    end_id: int = END_ID,
    id_bytes: int = 2,
    folder: str | None = None,
) -> DataFrame:
    """Encode every text, write the shards under ``folder`` and return the table of shards.

    Each document's ids end with ``end_id``.  ``id_bytes`` is 2 for vocabularies of up to
    65,536 ids, else 4.  ``folder`` must be one that all executors reach; by default it is a
    new one in the shared checkpoint folder.  Each attempt of a task writes files of its own
    name and only finished tasks are listed, so a lost executor leaves no half-written shard
    in the table.

    Null is an empty text.  Documents without an id come first and are reached by position;
    documents that share an id lie side by side and are found together.
    """
    path = tokenizer or tokenizer_path()
    folder = folder or shared_folder(docs, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = worker_tokens(path)
        ids, known, counts, shard, out = [], [], [], f"{folder}/{uuid.uuid4().hex}", None
        files, name = fs.FileSystem.from_uri(shard)
        for batch in batches:
            for rows, found, ends in tokens.of(batch.column("text")):
                part = batch.slice(rows.start, rows.stop - rows.start)
                if out is None:
                    files.create_dir(name.rpartition("/")[0], recursive=True)
                    out = files.open_output_stream(f"{name}.ids")
                out.write(np.insert(found, ends[1:], end_id).astype(f"<u{id_bytes}").tobytes())
                counts += (np.diff(ends) + 1).tolist()
                known.append(part.column("id").is_valid().to_numpy(zero_copy_only=False))
                ids.append(part.column("id").fill_null(0).to_numpy(zero_copy_only=False))
        if out is None:
            return
        out.close()
        all_ids, all_known = np.concatenate(ids), np.concatenate(known)
        with files.open_output_stream(f"{name}.index") as file:
            file.write(_index(all_ids, all_known, np.array(counts)))
        bounds = all_ids[all_known][[0, -1]].tolist() if all_known.any() else [None, None]
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "shard": TaskContext.get().partitionId(),
                    "path": shard,
                    "width": id_bytes,
                    "first_id": bounds[0],
                    "last_id": bounds[1],
                    "n_docs": len(all_ids),
                    "n_tokens": sum(counts),
                }
            ],
            pa.schema(
                [("shard", pa.int32()), ("path", pa.string()), ("width", pa.int32())]
                + [(c, pa.int64()) for c in ("first_id", "last_id", "n_docs", "n_tokens")]
            ),
        )

    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        # The text's hash splits a frequent id over shards and settles the order of ties.
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(shards, "id", "tie")
        .sortWithinPartitions("id", "tie")
        .drop("tie")
    )
    return stored(ordered.mapInArrow(write, _SHARD), "token-shards")


def read_token_files(shards: DataFrame) -> DataFrame:
    """Look every document up in its shard: its place in the corpus, length and checksum.

    Columns ``id``, ``start`` (token ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (CRC-32 of the ids as little-endian unsigned 32-bit integers).
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = TokenShard(row["path"], row["width"])
                position = np.arange(len(shard.ids))
                known = np.flatnonzero(shard.known)
                first, _ = shard.locate(shard.ids[known])
                # The rows of a repeated id follow its first one.
                repeat = known - np.searchsorted(shard.ids[known], shard.ids[known]) - (
                    known[0] if len(known) else 0
                )
                position[known] = first + repeat
                sums = [zlib.crc32(shard.read(p).astype("<u4").tobytes()) for p in position]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(shard.ids, pa.int64(), mask=~shard.known),
                        pa.array(row["before"] + shard.offsets[position]),
                        pa.array(shard.offsets[position + 1] - shard.offsets[position]),
                        pa.array(sums, pa.int64()),
                    ],
                    ["id", "start", "n_tokens", "ids_crc32"],
                )

    # One small row for each shard: the running total is cheap in a single task.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
    tasks = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(tasks).mapInArrow(
        read, "id long, start long, n_tokens long, ids_crc32 long"
    )
