"""Words of many texts at once, as arrays of 64-bit hashes.

Texts arrive as Arrow string columns. Their bytes are classified, cut into
words and hashed with a few NumPy passes, so no Python code runs per word.
All classes are sets of bytes: every byte of a multi-byte UTF-8 character is
128 or more, so a class of ASCII characters is exact on bytes too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK = 1 << 16
_MULTIPLIER = 0x9E3779B97F4A7C15
_WRAP = 1 << 64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_class(members: bytes) -> np.ndarray:
    """A lookup table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: Bytes of words that are separated by ASCII white space.
NOT_SPACE = ~byte_class(b" \t\n\v\f\r")
#: Bytes of words made of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = byte_class(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ" + bytes(range(128, 256)))

_EXACT = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]  # A-Z hash like a-z
_POWERS = np.cumprod(np.concatenate([[np.uint64(1)], np.full(_BLOCK - 1, _MULTIPLIER, np.uint64)]))
_INVERSE = pow(_MULTIPLIER, -1, _WRAP)
_INVERSES = np.cumprod(np.concatenate([[np.uint64(1)], np.full(_BLOCK - 1, _INVERSE, np.uint64)]))


class Words(NamedTuple):
    """Words in text order: hash, first byte, byte after the last; ``first``
    holds for each text the index of its first word (and the total at the end)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def texts(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins. Null: empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    if data is None:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def small_batches(batches: Iterable[pa.RecordBatch], text: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each hold about ``max_bytes`` at
    most (one text is never cut), which bounds the memory of array work. No
    batch has more than 65,536 rows, so two bytes tell its texts apart."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        total, begin = np.cumsum(size, dtype=np.int64), 0
        while begin < batch.num_rows:
            before = total[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(total, before + max_bytes, "right")))
            end = min(end, begin + (1 << 16))
            yield batch.slice(begin, end - begin)
            begin = end


def _prefix_sums(values: np.ndarray, positions: np.ndarray, code: np.ndarray | None) -> np.ndarray:
    """Sums of value * multiplier^index over all indexes below each (ascending) position."""
    out = np.empty(len(positions), np.uint64)
    blocks = len(values) // _BLOCK + 1
    edges = np.searchsorted(positions, np.arange(blocks + 1, dtype=np.int64) * _BLOCK)
    edges[-1] = len(positions)
    total, scale, step = 0, 1, pow(_MULTIPLIER, _BLOCK, _WRAP)
    for k in range(blocks):
        part = values[k * _BLOCK : (k + 1) * _BLOCK]
        part = code[part] if code is not None else part
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * _POWERS[: len(part)], out=sums[1:])
        inside = positions[edges[k] : edges[k + 1]] - k * _BLOCK
        out[edges[k] : edges[k + 1]] = sums[inside] * np.uint64(scale) + np.uint64(total)
        total = (total + int(sums[-1]) * scale) % _WRAP
        scale = scale * step % _WRAP
    return out


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, code: np.ndarray | None = None) -> np.ndarray:
    """A hash of the values in each range [start, end); equal runs of values get
    equal hashes wherever they stand. ``code`` maps small values to hashes."""
    sums = _prefix_sums(values, ends, code) - _prefix_sums(values, starts, code)
    blocks = int(starts[-1]) // _BLOCK + 1 if len(starts) else 1
    far = np.cumprod(np.concatenate([[np.uint64(1)], np.full(blocks, pow(_INVERSE, _BLOCK, _WRAP), np.uint64)]))
    return mix(sums * _INVERSES[starts % _BLOCK] * far[starts // _BLOCK] + (ends - starts).astype(np.uint64))


def find_words(column: pa.Array, member: np.ndarray = NOT_SPACE, fold: bool = True) -> Words:
    """Longest runs of ``member`` bytes in each text; ``fold`` ignores the case of A-Z."""
    data, offsets = text_bytes(column)
    inside = member[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | begins[1:]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(last) + 1
    return Words(range_hashes(data, starts, ends, _FOLDED if fold else _EXACT), starts, ends, np.searchsorted(starts, offsets))


def find_lines(column: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines that hold a word: the index of each line's first word, a hash of the
    exact line, and the text number. ``words`` are the words of the same column."""
    data, offsets = text_bytes(column)
    breaks = np.flatnonzero(data == 10)
    begins = np.union1d(offsets[:-1], breaks + 1)  # of lines; a break at a text's end begins an empty one
    line = np.searchsorted(begins, words.starts, "right") - 1
    first = np.flatnonzero(np.diff(line, prepend=-1))
    starts = begins[line[first]]
    stop = np.union1d(offsets[1:], breaks)
    ends = stop[np.searchsorted(stop, words.starts[first], "right")] if len(first) else starts
    return first, range_hashes(data, starts, ends, _EXACT), words.texts[first]


def count_bytes(column: pa.Array, member: np.ndarray) -> np.ndarray:
    """How many bytes of each text are in the class."""
    data, offsets = text_bytes(column)
    return np.diff(np.searchsorted(np.flatnonzero(member[data]), offsets))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words that lie within one text, and the
    index of the first word of each."""
    n = len(words.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    text = words.texts
    at = np.flatnonzero(text[:n] == text[size - 1 :])
    total = words.hashes[at]
    for k in range(1, size):
        total = total * np.uint64(_MULTIPLIER) + words.hashes[at + k]
    return mix(total), at
