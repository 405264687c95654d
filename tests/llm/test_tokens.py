"""Counts and files of tokens against encoding each whole text at once."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from casebook.llm.perfect_hash import PerfectHash
from casebook.llm.token_counts import token_counts
from casebook.llm.token_files import TokenShard, read_token_files, write_token_files
from casebook.llm.tokens import TextTokens, splice, tokenizer_path


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_counts_equal_whole_texts(spark, odd, odd_docs, tokenizer):
    for docs in (odd_docs, spark.read.parquet(f"{odd}/documents.parquet")):
        expected = Counter()
        for row in docs.collect():
            n = len(ids_of(tokenizer, row.text))
            expected[row.doc_id, len((row.text or "").encode()), n, n > 512] += 1
        assert Counter(map(tuple, token_counts(docs).collect())) == expected


@settings(max_examples=150, deadline=None)
@given(st.text(st.sampled_from("ab .,'1é\n\t 🙂s<|>"), max_size=120), st.integers(4, 40))
def test_spliced_chunks_equal_whole_text(text, chunk):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    encode = lambda part: tokenizer.encode(part, add_special_tokens=False)
    whole = ids_of(tokenizer, text)
    assert [i for part in splice(text, encode, chunk, 2) for i in part] == whole


@pytest.fixture(scope="module")
def pieces():
    return TextTokens(tokenizer_path())


def encoded(pieces, texts):
    found = []
    for _, ids, ends in pieces.of(pa.array(texts, pa.string())):
        found += [ids[a:b].tolist() for a, b in zip(ends, ends[1:])]
    return found


@settings(max_examples=600, deadline=None)
@given(st.lists(st.text(st.sampled_from("abst .,''1é\n\t 🙂…\u3000\x1f\x85<|>中"), max_size=60), max_size=4), st.booleans())
def test_pieces_equal_whole_texts(tokenizer, pieces, texts, special):
    texts += ["we'll 'sa .'s x<|endoftext|>y"] if special else []
    assert encoded(pieces, texts) == [ids_of(tokenizer, text) for text in texts]


def test_models_without_proven_boundaries_encode_whole_texts():
    import sentencepiece

    path = tokenizer_path("piece_bpe_32k.model")
    text = "  two  blanks and a word"
    whole = sentencepiece.SentencePieceProcessor(model_file=path).encode(text)
    assert encoded(TextTokens(path), [text, "", text]) == [whole, [], whole]


def test_files_hold_every_document_in_id_order(odd_docs, tokenizer):
    shards = write_token_files(odd_docs)
    rows = sorted(read_token_files(shards).collect(), key=lambda r: r.start)
    assert [r.id for r in rows] == [None, 0, 1, 2, 3, 3, 4, 5, 6, 7, 8, 9, 10]
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    start = 0
    for row in rows:
        ids = [*ids_of(tokenizer, texts[row.id]), 2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_keyed_access_finds_members_only(odd_docs, tokenizer):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    for row in write_token_files(odd_docs, id_bytes=4).collect():
        shard = TokenShard(row.path, row.width)
        wanted = np.arange(-50, 5000)
        first, rows = shard.locate(wanted)
        assert set(wanted[rows > 0]) == set(shard.ids[shard.known])
        for i in np.flatnonzero(rows):
            assert shard.read(first[i]).tolist() == [*ids_of(tokenizer, texts[wanted[i]]), 2]


def test_perfect_hash_numbers_each_key_once():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 20000).astype(np.uint64)
    assert sorted(PerfectHash.build(keys).find(keys)) == list(range(len(keys)))
    assert PerfectHash.build(keys[:0]).find(keys[:3]).tolist() == [-1, -1, -1]


def test_no_documents(no_docs):
    assert token_counts(no_docs).count() == 0
    assert read_token_files(write_token_files(no_docs)).count() == 0
