"""SentencePiece ids of whole texts and back, from a table of distinct marked words.

SentencePiece reads a text with a marker in place of each blank and one more in front.  Where no
piece of the vocabulary has a marker behind another character, no piece goes on over a marker
that follows a word, so a text is encoded word by word, each with the markers before it.  A task
lists the distinct marked words of a block of texts, encodes each once, and joins their ids back
by position.  Words that come back in later blocks are remembered.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.llm.tokens import IdTable, tokenizer_path
from casebook.llm.words import text_blocks

MODEL = "piece_bpe_32k.model"
MARKER = "▁"
BLANK = ord(" ")


class PieceTable(IdTable):
    """The ids of marked words, each with the blanks that stand for its markers."""

    def __init__(self, path: str):
        import sentencepiece

        self.pieces = sentencepiece.SentencePieceProcessor(model_file=path)
        # The library itself puts the first marker in front.
        super().__init__(lambda words: self.pieces.encode([word[1:] for word in words], num_threads=1))
        vocabulary = map(self.pieces.id_to_piece, range(self.pieces.get_piece_size()))
        #: Whether texts may be cut: no piece crosses a marker, and texts are not rewritten.
        self.cuts = not any(MARKER in piece.lstrip(MARKER) for piece in vocabulary) and (
            self.pieces.normalize("ａ  é ") == f"{MARKER}ａ{MARKER * 2}é{MARKER}"
        )


@functools.lru_cache(maxsize=1)
def worker_table(path: str) -> PieceTable:
    """The table of this Python worker: what it remembers serves all of the worker's tasks."""
    return PieceTable(path)


def marked_words(data: np.ndarray, bounds: np.ndarray, cuts: bool) -> np.ndarray:
    """Where marked words begin in a block of texts that all begin with a blank.

    A word begins at a blank that follows another character, unless nothing comes after it.
    """
    begins = np.zeros(len(data) + 1, bool)
    if cuts:
        blank = data == BLANK
        begins[1:-1] = blank[1:] & ~blank[:-1]
        begins[bounds[1:] - 1] = False
    begins[bounds] = True
    return begins


def encode_texts(table: PieceTable, column: pa.Array) -> Iterator[tuple[slice, list[np.ndarray]]]:
    """For each block of rows: the ids of each text, between the begin and the end id."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if table.cuts:
        column = pc.replace_substring(column, MARKER, " ")
    blank, nothing = pa.scalar(" ", column.type), pa.scalar("", column.type)
    ends = np.array([[table.pieces.bos_id()], [table.pieces.eos_id()]], np.int32)
    for rows, data, bounds in text_blocks(pc.binary_join_element_wise(blank, column, nothing)):
        flat, at = table.join(data, marked_words(data, bounds, table.cuts), bounds)
        yield rows, [np.concatenate([ends[0], flat[a:b], ends[1]]) for a, b in zip(at, at[1:])]


def sentence_pieces(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model: str | None = None
) -> DataFrame:
    """Each row's SentencePiece ids and the text that they decode to.

    Columns: the id, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers with the begin
    and end ids) and ``decoded``.  ``model`` is a file that every executor can read.  Null is an
    empty text, which has the begin and end ids only; repeated rows and null ids are encoded like
    any other, other columns are not looked at, and an empty table gives an empty one.  A text
    is encoded whole however long it is, in one go where it has no blanks.
    """
    path = model or tokenizer_path(MODEL)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = worker_table(path)
        for batch in batches:
            for rows, ids in encode_texts(table, batch.column("text")):
                columns = [
                    batch.column("key").slice(rows.start, len(ids)),
                    pa.array([found.astype("<u4").tobytes() for found in ids], pa.binary()),
                    pa.array(table.pieces.decode(ids), pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["key", "ids", "decoded"])

    key_type = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
        .mapInArrow(encode, f"key {key_type}, ids binary, decoded string")
        .select(
            F.col("key").alias(id_col),
            (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
            "ids",
            "decoded",
        )
    )
