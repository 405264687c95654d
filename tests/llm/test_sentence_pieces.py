"""SentencePiece ids joined from marked words against the library's ids of whole texts."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from casebook.llm import tokens
from casebook.llm.sentence_pieces import MODEL, PieceTable, encode_texts, sentence_pieces
from casebook.llm.tokens import tokenizer_path


@pytest.fixture(scope="module")
def pieces():
    return sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(MODEL))


@pytest.fixture(scope="module")
def table():
    return PieceTable(tokenizer_path(MODEL))


def whole(pieces, text):
    ids = pieces.encode(text or "", add_bos=True, add_eos=True)
    return ids, pieces.decode(ids)


def test_vocabulary_lets_texts_be_cut(table):
    assert table.cuts


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab  ▁.1é\n\t　🙂<s>\x00é"), max_size=40), max_size=5))
def test_joined_words_equal_whole_texts(pieces, table, texts):
    found = []
    for _, ids in encode_texts(table, pa.array(texts, pa.string())):
        found += [i.tolist() for i in ids]
    assert found == [whole(pieces, text)[0] for text in texts]


def test_every_row_is_encoded_whole(spark, odd, odd_docs, pieces):
    for docs in (odd_docs, spark.read.parquet(f"{odd}/documents.parquet")):
        expected = Counter()
        for row in docs.collect():
            ids, text = whole(pieces, row.text)
            expected[row.doc_id, len(ids), np.array(ids, "<u4").tobytes(), text] += 1
        found = sentence_pieces(docs).collect()
        assert Counter((r[0], r[1], bytes(r[2]), r[3]) for r in found) == expected


def test_words_dropped_from_the_table_are_encoded_again(monkeypatch, pieces):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED", 3)
    small = PieceTable(tokenizer_path(MODEL))
    for text in ["a b c d e", "e f g h", "a e x", "b a"]:
        ((_, (ids,)),) = encode_texts(small, pa.array([text]))
        assert ids.tolist() == whole(pieces, text)[0]
        assert len(small._rows) == len(small._ids) == len(small._used) <= 3


def test_no_documents(no_docs):
    assert sentence_pieces(no_docs).count() == 0
