"""Words and word shingles of whole Arrow batches, hashed with numpy.

A batch's texts are handled as one byte buffer: bytes are classified, words are
cut at separator bytes and every word is hashed by one segmented sum, so no
Python loop runs over words or documents. Memory stays bounded because
``text_blocks`` hands out a few megabytes at a time; one longer text forms a
block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20

_BYTES = np.arange(256)
WHITE_SPACE = np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
# every ASCII byte that is neither a letter nor a digit; bytes of longer characters count as letters
PUNCTUATION = (_BYTES < 128) & ~np.isin(_BYTES, list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"))

_random = np.random.default_rng(20)
_LETTER = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_LETTER[65:91] = _LETTER[97:123]  # A-Z count as a-z
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class TextBlock(NamedTuple):
    """Consecutive texts of a batch: ``data[offsets[i]:offsets[i + 1]]`` is row ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Hash, row within the block, and byte range of every word, in text order."""

    hashes: np.ndarray
    rows: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """The UTF-8 bytes of a string array in blocks of whole texts; null reads as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + block_bytes, side="right")) - 1)
        yield TextBlock(row, data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row])
        row = stop


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that high and low bits are equally random."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * _MIX
    return hashes ^ (hashes >> np.uint64(29))


def powers(count: int, step: np.uint64 = _STEP) -> np.ndarray:
    """1, step, step squared, ... modulo 2^64."""
    out = np.full(max(count, 1), step, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def split_words(block: TextBlock, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Cut the block's texts at separator bytes and hash each word, A-Z as a-z."""
    solid = ~separators[block.data]
    if not solid.any():
        empty = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), empty, empty, empty)
    starts = solid.copy()
    starts[1:] &= ~solid[:-1]
    borders = block.offsets[:-1][block.offsets[:-1] < len(block.data)]
    starts[borders] = solid[borders]
    begins = np.flatnonzero(starts)
    first = np.flatnonzero(starts[solid])
    letters = block.data[solid]
    lengths = np.diff(np.append(first, len(letters)))
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    hashes = mixed(np.add.reduceat(_LETTER[letters] * powers(int(lengths.max()))[place], first))
    return Words(hashes, np.searchsorted(block.offsets, begins, side="right") - 1, begins, begins + lengths)


def stems(block: TextBlock, words: Words, sizes: Sequence[int]) -> list[np.ndarray]:
    """Hashes of the first bytes of every word, one array for each number of bytes; A-Z as a-z."""
    factors = powers(max(sizes))
    total, out = np.zeros(len(words.hashes), np.uint64), []
    for place in range(max(sizes)):
        inside = words.begins + place < words.ends
        letters = block.data[np.where(inside, words.begins + place, 0)] if len(total) else np.zeros(0, np.uint8)
        total = total + np.where(inside, _LETTER[letters] * factors[place], 0)
        if place + 1 in sizes:
            out.append(mixed(total ^ np.uint64(place + 1)))
    return out


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Karp-Rabin hash of the ``size`` words from each word on, and whether the text has that many left.

    Words past the end of the text count as nothing.
    """
    count = len(words.hashes)
    hashes = np.zeros(count, np.uint64)
    for ahead, factor in enumerate(powers(size + 1, _MIX)[1:]):
        same = words.rows[ahead:] == words.rows[: max(count - ahead, 0)]
        hashes[: len(same)] += np.where(same, words.hashes[ahead:], 0) * factor
    full = np.zeros(count, bool)
    full[: max(count - size + 1, 0)] = words.rows[size - 1 :] == words.rows[: max(count - size + 1, 0)]
    return mixed(hashes), full


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words within a text, and their rows.

    A text with fewer words gives its whole sequence as one shingle.
    """
    hashes, full = windows(words, size)
    opening = np.ones(len(hashes), bool)
    opening[1:] = words.rows[1:] != words.rows[:-1]
    kept = full | opening
    return hashes[kept], words.rows[kept]
