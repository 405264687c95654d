"""How many tokens each document has, for documents of any length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.llm.tokens import tokenizer_path, worker_tokens

MAX_TOKENS = 512


def token_counts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    tokenizer: str | None = None,
    max_tokens: int = MAX_TOKENS,
) -> DataFrame:
    """``n_bytes``, ``n_tokens`` and ``over_limit`` for each row, without special tokens.

    ``tokenizer`` is a vocabulary file that every executor can read: ``.json`` for the
    tokenizers library, ``.model`` for sentencepiece.  Strings of special tokens inside a text
    are read as the library reads them by default.  Null is an empty text; repeated rows and
    null ids are counted like any other.
    """
    path = tokenizer or tokenizer_path()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = worker_tokens(path)
        for batch in batches:
            for rows, _, ends in tokens.of(batch.column("text")):
                part = batch.slice(rows.start, rows.stop - rows.start)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("n_bytes"), pa.array(np.diff(ends))],
                    ["key", "n_bytes", "n_tokens"],
                )

    key_type = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(
            F.col(id_col).alias("key"),
            F.col(text_col).alias("text"),
            F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        )
        .mapInArrow(count, f"key {key_type}, n_bytes long, n_tokens long")
        .select(
            F.col("key").alias(id_col),
            "n_bytes",
            "n_tokens",
            (F.col("n_tokens") > max_tokens).alias("over_limit"),
        )
    )
