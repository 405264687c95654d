"""Token ids of long and ordinary texts, put together from parts that are encoded on their own.

A byte-level tokenizer first splits a text into runs of letters, digits or other characters, each
with the blank before it, and no token goes on over such a split.  Where a split only depends on
the characters next to it, it is a *stable boundary*, at which a text may be cut.

Ordinary texts are cut at their stable boundaries; the distinct pieces of a block of texts are
encoded once, their ids are joined back by position, and frequent pieces are remembered.  A huge
text is encoded in overlapping chunks with offsets; two chunks are spliced at a stable boundary
that both have as a token's start, and the overlap is widened until there is one.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa

from casebook.llm.words import text_blocks

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 9
#: Pieces that a Python worker remembers between blocks of texts, and the longest one it keeps.
MAX_REMEMBERED, MAX_PIECE_CHARS = 1 << 19, 64
#: Pieces encoded in one call: the library's record of a piece is far larger than its ids.
PIECES_AT_ONCE = 1 << 12
TOKENIZER = "byte_bpe_50k.json"
IDS = pa.large_list(pa.int32())

# White space by any of the libraries' definitions.
_SPACE = "\\s\u180e\u200b\ufeff"
_STABLE = re.compile(f"(?<=[^{_SPACE}]) (?=[^{_SPACE}])")

_BLANK, _LETTER, _DIGIT, _MARK, _OTHER = 1, 2, 3, 4, 5
#: The kind of a character by its first byte; 0 is white space, or a byte that may begin some.
_KIND = np.zeros(256, np.uint8)
_KIND[33:127] = [_LETTER if chr(i).isalpha() else _DIGIT if chr(i).isdigit() else _MARK for i in range(33, 127)]
_KIND[0xC0:] = _OTHER
_KIND[[0xC2, 0xE1, 0xE2, 0xE3, 0xEF]] = 0
_KIND[32] = _BLANK


def tokenizer_path(name: str = TOKENIZER) -> str:
    """The path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def splice(
    text: str,
    encode: Callable[[str], Any],
    chunk: int = CHUNK_CHARS,
    overlap: int = OVERLAP_CHARS,
) -> Iterator[list[int]]:
    """Token ids of ``text`` in order, from overlapping chunks of about ``chunk`` characters."""
    begin, keep_from, end = 0, 0, min(chunk, len(text))
    encoded = encode(text[:end])
    while end < len(text):
        width, cut = overlap, None
        while cut is None and end - width > keep_from:
            after = end - width
            following_end = min(after + max(chunk, 2 * width), len(text))
            following = encode(text[after:following_end])
            starts = {after + a for a, _ in following.offsets}
            shared = starts.intersection(begin + a for a, _ in encoded.offsets)
            stable = (m.start() for m in _STABLE.finditer(text, after + 1, end))
            cut = next((p for p in stable if p in shared), None)
            width *= 2
        if cut is None:  # no boundary in the whole chunk: encode it again with what follows
            end = min(end + (end - begin), len(text))
            encoded = encode(text[begin:end])
            continue
        yield [i for i, (a, _) in zip(encoded.ids, encoded.offsets) if keep_from <= begin + a < cut]
        begin, keep_from, end, encoded = after, cut, following_end, following
    yield [i for i, (a, _) in zip(encoded.ids, encoded.offsets) if keep_from <= begin + a]


class IdTable:
    """The ids of pieces of text; when it is full, the pieces not used for longest go."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self._encode = encode
        self._rows: dict[str, int] = {}
        self._ids = pa.array([], IDS)
        self._used, self._block = np.zeros(0, np.int64), 0

    def of(self, pieces: list[str]) -> pa.Array:
        """The list of ids of each piece; the pieces are distinct."""
        rows = np.fromiter(map(self._rows.get, pieces, itertools.repeat(-1)), np.int64, len(pieces))
        self._block += 1
        self._used[rows[rows >= 0]] = self._block
        unknown = np.flatnonzero(rows < 0)
        new = [pieces[i] for i in unknown]
        ids = self._encode(new)
        ends = np.cumsum([0, *map(len, ids)])
        flat = np.fromiter(itertools.chain.from_iterable(ids), np.int32, ends[-1])
        new_ids = pa.LargeListArray.from_arrays(ends, flat)
        rows[unknown] = len(self._ids) + np.arange(len(new))
        found = pa.concat_arrays([self._ids, new_ids]).take(pa.array(rows))
        self._remember(new, new_ids)
        return found

    def _remember(self, pieces: list[str], ids: pa.Array) -> None:
        short = [len(piece) <= MAX_PIECE_CHARS for piece in pieces]
        self._ids = pa.concat_arrays([self._ids, ids.filter(pa.array(short, pa.bool_()))])
        self._rows.update(zip(itertools.compress(pieces, short), itertools.count(len(self._rows))))
        self._used = np.append(self._used, np.full(sum(short), self._block))
        if len(self._rows) > MAX_REMEMBERED:
            kept = np.sort(np.argsort(-self._used, kind="stable")[: MAX_REMEMBERED // 2])
            known = list(self._rows)
            self._rows = {known[row]: i for i, row in enumerate(kept)}
            self._ids, self._used = self._ids.take(pa.array(kept)), self._used[kept]

    def join(self, data: np.ndarray, begins: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a block of texts cut into pieces at ``begins``, and where each text's begin."""
        offsets = np.flatnonzero(begins)
        pieces = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)
        ).dictionary_encode()
        listed = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = self.of(listed).take(pieces.indices)
        # An empty text has no piece; it begins where the next text does.
        return ids.values.to_numpy(), ids.offsets.to_numpy()[np.searchsorted(offsets, bounds)]


def stable_cuts(data: np.ndarray, bounds: np.ndarray, only_blanks: bool = False) -> np.ndarray:
    """Where pieces of a block of texts begin; the last value stands for the end of the block.

    A blank between two characters that are no white space begins a piece, and so does a letter,
    digit or mark (of ASCII) after one of another kind, but for a letter after an apostrophe,
    which may be a contraction.  Texts of over ``CHUNK_CHARS`` bytes are left in one piece.
    """
    begins = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        lead = np.maximum.accumulate(np.where((data & 0xC0) != 0x80, np.arange(len(data)), 0))
        kind = _KIND[data[lead]]
        before, this, after = kind[:-2], kind[1:-1], kind[2:]
        begins[1:-2] = (this == _BLANK) & (before > _BLANK) & (after > _BLANK)
        if not only_blanks:
            before, this = kind[:-1], kind[1:]
            plain = (before > _BLANK) & (before < _OTHER) & (this > _BLANK) & (this < _OTHER)
            contraction = (data[:-1] == ord("'")) & (this == _LETTER)
            begins[1:-1] |= plain & (before != this) & ~contraction
    for text in np.flatnonzero(np.diff(bounds) > CHUNK_CHARS):
        begins[bounds[text] : bounds[text + 1]] = False
    begins[bounds] = True
    return begins


class TextTokens:
    """Encodes columns of texts, without special tokens but those that stand in a text.

    Vocabularies without proven stable boundaries (SentencePiece models, other ways of splitting)
    encode each text in one go.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._special: list[bytes] = []
        if path.endswith(".model"):
            import sentencepiece

            pieces = sentencepiece.SentencePieceProcessor(model_file=path)
            self._table = IdTable(lambda texts: pieces.encode(texts, num_threads=1))
            self._proven = False
            return
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        splits = rules.get("pre_tokenizer") or {}
        added = [token["content"] for token in rules.get("added_tokens") or []]
        self._special = [token.encode() for token in added]
        self._proven = (
            rules.get("normalizer") is None
            and splits.get("type") == "ByteLevel"
            and splits.get("use_regex", True)
            and not splits.get("add_prefix_space")
            and not any(re.search(f"[{_SPACE}]", token) for token in added)
        )
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._table = IdTable(self._encode)

    def _encode(self, pieces: list[str]) -> list[list[int]]:
        found = []
        for first in range(0, len(pieces), PIECES_AT_ONCE):
            some = pieces[first : first + PIECES_AT_ONCE]
            long = [i for i, piece in enumerate(some) if self._proven and len(piece) > CHUNK_CHARS]
            huge = {i: some[i] for i in long}
            for i in long:
                some[i] = ""
            ids = [e.ids for e in self._tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            for i, text in huge.items():
                encode = lambda part: self._tokenizer.encode(part, add_special_tokens=False)
                ids[i] = list(itertools.chain.from_iterable(splice(text, encode)))
            found += ids
        return found

    def of(self, column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """For each block of rows: all ids, and where in them each text's ids begin and end."""
        for rows, data, bounds in text_blocks(column):
            if self._proven:
                raw = data.tobytes() if self._special else b""
                begins = stable_cuts(data, bounds, any(token in raw for token in self._special))
            else:
                begins = np.zeros(len(data) + 1, bool)
                begins[bounds] = True
            yield rows, *self._table.join(data, begins, bounds)


@functools.lru_cache(maxsize=1)
def worker_tokens(path: str) -> TextTokens:
    """The encoder of this Python worker: what it remembers serves all of the worker's tasks."""
    return TextTokens(path)
