"""Word and shingle hashes of whole texts, computed over Arrow batches with numpy.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return, with A-Z lower-cased. A shingle is a run of consecutive words. Both are represented by
64-bit hashes, so two texts with the same words have the same hashes wherever they are computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORDS_PER_SHINGLE = 5
#: Bytes of text hashed at a time: keeps the working arrays in the tens of megabytes.
SEGMENT_BYTES = 1 << 20

_rng = np.random.default_rng(20240607)
_BYTE_VALUES = _rng.integers(1, 2**64, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_PLACES = _rng.integers(1, 2**64, WORDS_PER_SHINGLE, dtype=np.uint64) | np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd number modulo 2**64."""
    known = _powers[base]
    while len(known) < n:
        known = np.concatenate([known, known * np.uint64(pow(base, len(known), 2**64))])
        _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _segments(offsets: np.ndarray, data: np.ndarray, space: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes into segments of about SEGMENT_BYTES that never split a word."""
    start, end = int(offsets[0]), int(offsets[-1])
    while start < end:
        stop = min(end, start + SEGMENT_BYTES)
        while stop < end and not space[data[stop]]:
            stop += 1
        yield start, stop
        start = stop


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a batch of texts, and where each text's words begin and end.

    Text ``i`` owns ``words[bounds[i]:bounds[i + 1]]``. A null text has no words.
    """
    hashes, bounds, *_ = located_words(texts, _SPACE)
    return hashes, bounds


def located_words(texts: pa.Array, space: np.ndarray) -> tuple[np.ndarray, ...]:
    """As word_hashes, and the bytes of all texts with the first byte and the end of each word.

    ``space`` says for each byte value whether it separates words.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, at, content = texts.buffers()
    offsets = np.frombuffer(at, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    hashes, firsts, lasts = [], [], []
    for start, stop in _segments(offsets, data, space):
        part = data[start:stop]
        inside = ~space[part]
        breaks = np.zeros(len(part) + 1, bool)
        lo, hi = np.searchsorted(offsets, [start, stop])
        breaks[offsets[lo:hi] - start] = True
        before = np.concatenate([[False], inside])
        after = np.concatenate([inside, [False]])
        first = np.flatnonzero(after & (~before | breaks))
        last = np.flatnonzero(before & (~after | breaks))
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * _powers_of(_BASE, len(part)), out=total[1:])
        hashes.append(mix((total[last] - total[first]) * _powers_of(_BASE_INVERSE, len(part))[first]))
        firsts.append(first + start)
        lasts.append(last + start)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64), data, np.zeros(0, np.int64), np.zeros(0, np.int64)
    first = np.concatenate(firsts)
    return np.concatenate(hashes), np.searchsorted(first, offsets), data, first, np.concatenate(lasts)


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """Hashes of a text's shingles in text order; a shorter text is one shingle as a whole."""
    if len(words) == 0:
        return words
    n = max(1, len(words) - WORDS_PER_SHINGLE + 1)
    total = np.full(n, min(len(words), WORDS_PER_SHINGLE), np.uint64)
    for k in range(min(len(words), WORDS_PER_SHINGLE)):
        total += words[k : k + n] * _PLACES[k]
    return mix(total)
