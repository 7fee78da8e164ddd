"""Word shingles of whole texts as 64-bit hashes, computed with numpy over Arrow batches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. A text's set holds the hashes of
its distinct runs of five words, or of the whole word sequence when it has
fewer. Null texts and texts without words have an empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WIDTH = 5
#: Texts are hashed in groups of about this many bytes, so memory follows it and the longest text.
GROUP_BYTES = 1 << 20

_SEED = np.random.default_rng(20240229)
_BYTE = _SEED.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_BYTE[[9, 10, 11, 12, 13, 32]] = 0
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole word (the splitmix64 finalizer)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def words(values: np.ndarray, ends: np.ndarray, cut: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Hash and start of every word in order, and how many words each text has.

    ``values`` holds one number per byte, 0 between words, for texts back to
    back that end at ``ends``. ``cut`` marks bytes that begin a new word anyway.
    """
    inside = values != 0
    fresh = inside.copy()
    fresh[1:] &= ~inside[:-1]
    if cut is not None:
        fresh |= cut
    first = np.concatenate(([0], ends[:-1]))
    first = first[first < len(values)]
    fresh[first] = inside[first]
    starts = np.flatnonzero(fresh)
    if not len(starts):
        return np.empty(0, np.uint64), starts, np.zeros(len(ends), np.int64)
    spans = np.diff(np.append(starts, len(values)))
    place = np.arange(starts[0], len(values)) - np.repeat(starts, spans)
    powers = np.full(int(spans.max()), _STEP)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    hashes = np.add.reduceat(values[starts[0] :] * powers[place], starts - starts[0])
    return mix(hashes), starts, np.diff(np.searchsorted(starts, ends), prepend=0)


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, A-Z as a-z, and how many words each text has."""
    hashes, _, counts = words(_BYTE[data], ends)
    return hashes, counts


def shingle_sets(data: np.ndarray, ends: np.ndarray, width: int = WIDTH) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, counts = word_hashes(data, ends)
    salt = mix(np.arange(1, width + 1, dtype=np.uint64) * _STEP) | np.uint64(1)
    runs = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width if len(runs) else 0):
        runs += hashes[k : k + len(runs)] * salt[k]
    runs = mix(runs)
    sets, at = [], 0
    for n in counts.tolist():
        if n >= width:
            own = np.sort(runs[at : at + n - width + 1])
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        elif n:
            whole = (hashes[at : at + n] * salt[:n]).sum(dtype=np.uint64) + np.uint64(n)
            sets.append(mix(np.array([whole], np.uint64)))
        else:
            sets.append(np.empty(0, np.uint64))
        at += n
    return sets


def grouped(texts: pa.Array, size: int = GROUP_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cuts a string column into groups of whole texts of about ``size`` bytes: first row, bytes, ends. Nulls count as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row] : offsets[stop]], offsets[row + 1 : stop + 1] - offsets[row]
        row = stop
