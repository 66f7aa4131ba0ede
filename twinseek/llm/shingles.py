"""Hashes of words and word runs for whole batches of texts, in numpy.

Texts are lower-cased in ASCII and parted at white space on the bytes of the
Arrow column, so no Python string is made. Batches are worked off in pieces of
about a megabyte of text, which bounds memory and keeps it in the CPU's cache.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE = 1 << 20

_RANDOM = np.random.default_rng(20240501)
_BYTE = _RANDOM.integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_STEPS = _RANDOM.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers one to one, so that their order and low bits look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base & (1 << 64) - 1, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _hashed_words(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word; a word also begins at each break."""
    space = _SPACE[data]
    first = np.empty(len(data) + 1, bool)
    first[0] = first[-1] = True
    first[1:-1] = space[:-1]
    first[breaks] = True
    starts = np.flatnonzero(first[:-1] & ~space)
    # A word ends where white space or the next text begins.
    last = np.empty(len(data), bool)
    last[:-1] = space[1:]
    last[-1:] = True
    last |= first[1:]
    ends = np.flatnonzero(last & ~space) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[_LOWER[data]] * _powers(_BASE, len(data)), out=sums[1:])
    inverse = _powers(pow(_BASE, -1, 1 << 64), len(data))
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64)), starts


def _pieces(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about a megabyte together, or one longer text."""
    at = 0
    while at < len(offsets) - 1:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PIECE, "right")) - 1)
        yield at, end
        at = end


def word_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per piece of the texts: hashes of their words in order, and where each text's words begin and the last ends.

    Null and empty texts have no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    for at, end in _pieces(offsets):
        low, high = int(offsets[at]), int(offsets[end])
        hashes, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        while low < high:  # a text longer than a piece is cut at white space
            cut = min(high, low + 2 * PIECE)
            if cut < high:
                spaces = np.flatnonzero(_SPACE[data[low:cut]])
                while not len(spaces) and cut < high:
                    cut = min(high, cut + 2 * PIECE)
                    spaces = np.flatnonzero(_SPACE[data[low:cut]])
                cut = low + int(spaces[-1]) + 1 if cut < high else high
            breaks = offsets[at:end] - low
            found, first = _hashed_words(data[low:cut], breaks[(breaks >= 0) & (breaks < cut - low)])
            hashes.append(found)
            starts.append(first + low)
            low = cut
        yield np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets[at:end + 1])


def runs(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n words of each text, and their bounds; a shorter text is one run, an empty one none."""
    total = len(words)
    hashed = np.zeros(total, np.uint64)
    size = np.diff(bounds)
    for k in range(min(n, total)):
        hashed[:total - k] += words[k:] * _STEPS[k]
    count = np.where(size >= n, size - n + 1, np.minimum(size, 1))
    for i in np.flatnonzero((size > 0) & (size < n)):
        own = words[bounds[i]:bounds[i + 1]]
        hashed[bounds[i]] = (own * _STEPS[:len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    ends = np.concatenate([[0], np.cumsum(count)])
    at = np.arange(ends[-1]) - np.repeat(ends[:-1] - bounds[:-1], count)
    return mix(hashed[at]), ends


def distinct_runs(texts: pa.Array, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per piece of the texts: the sorted set of run hashes of each text, and their bounds."""
    for words, bounds in word_hashes(texts):
        hashes, ends = runs(words, bounds, n)
        sets = [np.unique(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        yield np.concatenate([np.empty(0, np.uint64), *sets]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
