"""Hashes of five-word shingles for a whole Arrow batch of texts at once."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

WORDS = 5
SEGMENT = 1 << 19
"""Bytes hashed at a time, which bounds the memory for very long texts."""
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the (odd) base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 2**64)
    return tuple(
        np.multiply.accumulate(np.r_[np.uint64(1), np.full((1 << bits) - 1, b, np.uint64)]) for b in (_BASE, inverse)
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and each text's end; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in a row, and offsets of each text's words."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    gap = _SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.r_[True, gap[:-1]] | edge[:-1]
    after = np.r_[gap[1:], True] | edge[1:]
    begins, ends = np.flatnonzero(~gap & before), np.flatnonzero(~gap & after) + 1
    hashes = np.empty(len(begins), np.uint64)
    done = 0
    while done < len(begins):  # whole words of about a segment at a time
        start = begins[done]
        until = max(done + 1, int(np.searchsorted(ends, start + SEGMENT, side="right")))
        part = data[start : ends[until - 1]].astype(np.uint64) + np.uint64(1)
        powers, inverses = _powers(max(SEGMENT.bit_length(), len(part).bit_length()))
        sums = np.r_[np.uint64(0), np.cumsum(part * powers[: len(part)])]
        first = begins[done:until] - start
        hashes[done:until] = mix((sums[ends[done:until] - start] - sums[first]) * inverses[first])
        done = until
    return hashes, np.searchsorted(begins, offsets)


def shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all five-word shingles in a row, and offsets of each text's shingles.

    A text of one to four words has one shingle, of all its words; a text
    without words has none.
    """
    words, offsets = word_hashes(texts)
    counts = np.diff(offsets)
    numbers = np.where(counts >= WORDS, counts - WORDS + 1, np.minimum(counts, 1))
    ends = np.repeat(offsets[1:], numbers)
    bounds = np.r_[0, np.cumsum(numbers)]
    first = np.arange(bounds[-1]) - np.repeat(bounds[:-1], numbers) + np.repeat(offsets[:-1], numbers)
    padded = np.r_[words, np.zeros(WORDS, np.uint64)]
    hashes = np.zeros(len(first), np.uint64)
    for k in range(WORDS):
        word = np.where(first + k < ends, padded[first + k], np.uint64(0))
        hashes = hashes * np.uint64(_BASE) + word
    return mix(hashes), bounds


def occurrences(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sort each text's shingles and tell repeats apart by their occurrence.

    A shingle found n times becomes n different elements, so that sums over
    common elements equal sums over the smaller of two counts.  Returns two
    columns: the element and its shingle.
    """
    out = np.empty((len(hashes), 2), np.uint64)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        ordered = np.sort(hashes[a:b])
        out[a:b, 1] = ordered
        same = ordered[1:] == ordered[:-1]
        if same.any():
            starts = np.flatnonzero(np.r_[True, ~same])
            number = np.arange(b - a) - np.repeat(starts, np.diff(np.r_[starts, b - a]))
            ordered = np.where(number > 0, mix(ordered + number.astype(np.uint64)), ordered)
        out[a:b, 0] = ordered
    return out


def slices(batch: pa.RecordBatch, column: int, most_bytes: int = 2 << 20):
    """Cut a batch into runs of rows whose texts hold about ``most_bytes`` together."""
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most_bytes, side="right")) - 1)
        yield batch.slice(start, end - start)
        start = end
