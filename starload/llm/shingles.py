"""Word shingles of whole Arrow batches, worked out on their bytes with numpy.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. Each word and each
run of five words gets a 64-bit hash; a document's set is its distinct shingle hashes in
ascending order. A document of one to four words has its whole sequence as its only shingle,
one without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
# Bytes hashed at a time: the work arrays take about forty times as much.
PIECE_BYTES = 1 << 20

_draw = np.random.default_rng(20240501)
_VALUE = _draw.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUE[ord("A") : ord("Z") + 1] = _VALUE[ord("a") : ord("z") + 1]
VISIBLE = np.ones(256, bool)
VISIBLE[[0x20, *range(0x09, 0x0E)]] = False
# Letters and digits alone, for words without their punctuation.
LETTERS = np.zeros(256, bool)
LETTERS[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(0x80, 0x100)]] = True
_FACTOR = _draw.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_up, _down = _powers(_BASE, PIECE_BYTES), _powers(_BASE_INVERSE, PIECE_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a string column without NULLs, and where each text starts."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def _hash_words(data: np.ndarray, borders: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word; no word crosses one of the ``borders``."""
    inside = in_word[data]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[borders] = False
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[borders[borders > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after)
    up, down = _up, _down
    if len(data) > len(up):  # one word longer than a piece
        up, down = _powers(_BASE, len(data)), _powers(_BASE_INVERSE, len(data))
    terms = _VALUE[data] * up[: len(data)]
    sums = np.cumsum(terms, dtype=np.uint64)
    return starts, mix((sums[ends] - sums[starts] + terms[starts]) * down[starts])


def _cut(data: np.ndarray, offsets: np.ndarray, at: int, in_word: np.ndarray) -> int:
    """Where the piece starting at ``at`` may end without cutting a word."""
    end = at + PIECE_BYTES
    if end >= len(data):
        return len(data)
    space = np.flatnonzero(~in_word[data[at:end]])
    last = at + int(space[-1]) + 1 if len(space) else at
    last = max(last, int(offsets[np.searchsorted(offsets, end, "right") - 1]))
    if last > at:
        return last
    text_end = int(offsets[np.searchsorted(offsets, end)])
    for ahead in range(end, text_end, PIECE_BYTES):
        space = np.flatnonzero(~in_word[data[ahead : min(ahead + PIECE_BYTES, text_end)]])
        if len(space):
            return ahead + int(space[0]) + 1
    return text_end


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray = VISIBLE
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each text's first word (one more at the end)."""
    starts, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    at = 0
    while at < len(data):
        end = _cut(data, offsets, at, in_word)
        borders = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        first, found = _hash_words(data[at:end], borders, in_word)
        starts.append(first + at)
        hashes.append(found)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The shingle set of each text: distinct 64-bit hashes, ascending."""
    words, first = word_hashes(*text_bytes(column))
    runs = max(0, len(words) - SHINGLE_WORDS + 1)
    shingles = np.zeros(runs, np.uint64)
    for k in range(SHINGLE_WORDS if runs else 0):
        shingles += words[k : k + runs] * _FACTOR[k]
    shingles = mix(shingles)
    for start, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        count = end - start
        if count >= SHINGLE_WORDS:
            yield np.unique(shingles[start : end - SHINGLE_WORDS + 1])
        elif count:
            whole = (words[start:end] * _FACTOR[:count]).sum(dtype=np.uint64)
            yield mix(np.array([whole + np.uint64(count)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
