"""The digests of the corpus queries against the same digests of whole texts."""

from __future__ import annotations

import hashlib

import numpy as np
import sentencepiece

from casebook.llm import queries
from casebook.llm.sentence_pieces import MODEL
from casebook.llm.tokens import tokenizer_path
from test_vector_codes import brute_force

sha256 = lambda data: hashlib.sha256(data).hexdigest()


def test_vector_codes(spark, odd):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    labels = {r.vec_id: r.label for r in rows}
    books, coded = brute_force([(r.vec_id, r.embedding) for r in rows])
    numbers = ",".join(str(x) for book in books for entry in book for x in entry)
    total = {}
    for key, _, error in coded:
        total[labels[key]] = total.get(labels[key], 0) + error
    expected = [(k, c.hex(), e, total[labels[k]], sha256(numbers.encode())) for k, c, e in coded]
    assert sorted(map(tuple, queries.vector_codes(spark, odd).collect())) == expected


def test_piece_ids(spark, odd):
    pieces = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(MODEL))
    expected = []
    for row in spark.read.parquet(f"{odd}/documents.parquet").collect():
        ids = pieces.encode(row.text or "", add_bos=True, add_eos=True)
        digests = sha256(np.array(ids, "<u4").tobytes()), sha256(pieces.decode(ids).encode())
        expected.append((row.doc_id, len(ids), *digests))
    assert sorted(map(tuple, queries.piece_ids(spark, odd).collect())) == sorted(expected)


def test_ranked_documents(spark, sf001):
    found = queries.ranked_documents(spark, sf001)
    assert found.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    ranks = {}
    for row in found.orderBy("item_id", "rank").collect():
        ranks.setdefault(row.item_id, []).append(row.rank)
    assert all(found == list(range(1, len(found) + 1)) for found in ranks.values())
