"""Words and word shingles of Arrow text columns as 64-bit hashes.

Texts are read as the UTF-8 bytes that Arrow already holds, many documents at
a time, so no Python object is made per document or word.  A word's hash is a
polynomial over its bytes, taken as the difference of two running sums; equal
words have equal hashes wherever they stand.  Different words or shingles
share a hash about once in 2^64 comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; a longer text is handled alone.
PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_classes(separators: bytes) -> np.ndarray:
    """A value per byte: 0 for separators, else a fixed random number, the
    same for an upper-case and a lower-case ASCII letter."""
    values = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    values[np.frombuffer(separators, np.uint8)] = 0
    return values


@lru_cache(maxsize=2)
def _powers(size: int, base: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that all bits depend on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_pieces(texts: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of runs of texts of about
    ``piece_bytes``; a null text is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + piece_bytes, side="right")) - 1)
        end = min(end, len(texts))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


@dataclass
class Words:
    """Words of a run of texts: text i has words first[i] to first[i + 1]."""

    hashes: np.ndarray
    first: np.ndarray


def scan_words(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> Words:
    """Hash every maximal run of bytes that are not separators."""
    size = len(data)
    if not size:
        return Words(np.empty(0, np.uint64), np.zeros(len(offsets), np.int64))
    values = classes[data]
    inside = values != 0
    edges = np.zeros(size + 1, bool)
    edges[offsets] = True
    before = np.empty(size, bool)
    before[0] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edges[:-1]))
    after = np.empty(size, bool)
    after[-1] = False
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edges[1:])) + 1
    room = 1 << max(20, (size + 1).bit_length())
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(values * _powers(room, _BASE)[:size], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * _powers(room, _BASE_INVERSE)[starts])
    return Words(hashes, np.searchsorted(starts, offsets))


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words, and where each text's
    begin.  A text of fewer words, but not none, has them all as one."""
    counts = np.diff(words.first)
    windows = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    first = np.concatenate(([0], np.cumsum(windows)))
    out = np.zeros(first[-1], np.uint64)
    shift = np.repeat(words.first[:-1] - first[:-1], windows)
    start = np.arange(first[-1]) + shift
    length = np.repeat(np.minimum(counts, width), windows)
    short = bool(len(length)) and int(length.min()) < width
    for i in range(width):
        factor = np.uint64(pow(_BASE, 2 * i + 1, 1 << 64))
        if short:
            held = i < length
            out[held] += words.hashes[start[held] + i] * factor
        else:
            out += words.hashes[start + i] * factor
    return mixed(out + length.astype(np.uint64)), first
