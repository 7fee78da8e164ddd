"""Token ids of whole texts with a tokenizer file, each distinct word encoded once per worker.

Works for tokenizers that treat white space only as a separator, so that the
ids of a text are the ids of its words in order.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np
import pyarrow as pa

from dwell.llm import shingles

#: Distinct words that a worker remembers before it starts afresh.
REMEMBERED_WORDS = 2_000_000
TOKENIZER_FILE = "word_bpe_49k.json"

_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[[9, 10, 13, 32]] = 0
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_POINT = np.zeros(256, bool)
_POINT[[44, 46]] = True


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class WordTokenizer:
    """Encodes Arrow string columns; a null text has no ids."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._encode = Tokenizer.from_file(path).encode
        self._forget()

    def _forget(self) -> None:
        self._known = np.empty(0, np.uint64)
        self._first = self._size = np.empty(0, np.int64)
        self._ids = np.empty(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        encoded = [self._encode(w.decode(), add_special_tokens=False).ids for w in words]
        size = np.fromiter(map(len, encoded), np.int64, len(encoded))
        first = len(self._ids) + np.cumsum(size) - size
        self._ids = np.concatenate((self._ids, np.fromiter((i for ids in encoded for i in ids), np.uint32)))
        place = np.searchsorted(self._known, hashes)
        self._known = np.insert(self._known, place, hashes)
        self._first = np.insert(self._first, place, first)
        self._size = np.insert(self._size, place, size)

    def _group(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # a full stop or comma after a letter never shares a token with it
        cut = _POINT[data]
        cut[1:] &= _LETTER[data[:-1]]
        cut[:1] = False
        hashes, starts, counts = shingles.words(_BYTE[data], ends, cut)
        distinct, example, back = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._known) > REMEMBERED_WORDS:
            self._forget()
        place = np.searchsorted(self._known, distinct)
        new = np.ones(len(distinct), bool)
        seen = place < len(self._known)
        new[seen] = self._known[place[seen]] != distinct[seen]
        if new.any():
            stops = np.append(starts[1:], len(data))
            raw = data.tobytes()
            self._learn(distinct[new], [raw[starts[i] : stops[i]] for i in example[new]])
            place = np.searchsorted(self._known, distinct)
        at = place[back]
        sizes = self._size[at]
        stops = np.concatenate(([0], np.cumsum(sizes)))
        picked = self._ids[np.repeat(self._first[at] - stops[:-1], sizes) + np.arange(stops[-1])]
        return picked, stops[np.cumsum(counts)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids back to back, and where each text's ids end."""
        ids, ends, total = [np.empty(0, np.uint32)], [np.empty(0, np.int64)], 0
        for _, data, stops in shingles.grouped(texts):
            picked, own = self._group(data, stops)
            ids.append(picked)
            ends.append(own + total)
            total += len(picked)
        return np.concatenate(ids), np.concatenate(ends)


@cache
def worker_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, so that words learnt in one task serve the next."""
    return WordTokenizer(path)
