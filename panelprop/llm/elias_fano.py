"""Compact storage of ascending integers (partitioned Elias-Fano), and a trie of it.

Ascending values are cut into blocks. In each, the lower bits of a value (as
many as its average gap needs) are stored as they are, and the upper ones as
the distance to the value before in unary, about two bits a value. Levels lie
in an unlinked file that is mapped into memory, so the system can drop and
reread their pages.
"""

from __future__ import annotations

import tempfile
from typing import NamedTuple

import numpy as np

BLOCK = 1 << 15
#: Bits that tell the successors of one trie node apart.
CONTEXT_BITS = 40


def mapped(values: np.ndarray) -> np.ndarray:
    """The same values in a memory-mapped file that vanishes with the array."""
    if not len(values):
        return values
    with tempfile.TemporaryFile() as file:
        values.tofile(file)
        file.flush()
        return np.memmap(file, values.dtype, "r", shape=values.shape)


class Ascending:
    """Strictly or weakly ascending uint64 values, searched a block at a time."""

    def __init__(self, values: np.ndarray):
        self.size = len(values)
        self.heads = values[::BLOCK].copy()
        parts, self.layout, at = [], [], 0
        for head, begin in zip(self.heads, range(0, self.size, BLOCK)):
            gaps = values[begin : begin + BLOCK] - head
            n = len(gaps)
            low = max(0, (int(gaps[-1]) // n).bit_length() - 1)
            bits = np.unpackbits(gaps.astype(">u8").view(np.uint8).reshape(n, 8), axis=1)[:, 64 - low :]
            high = (gaps >> np.uint64(low)).astype(np.int64) + np.arange(n)
            unary = np.zeros(int(high[-1]) + 1, bool)
            unary[high] = True
            parts += [np.packbits(bits), np.packbits(unary)]
            self.layout.append((at, at + len(parts[-2]), at + len(parts[-2]) + len(parts[-1]), low))
            at = self.layout[-1][2]
        self.data = mapped(np.concatenate(parts) if parts else np.zeros(0, np.uint8))

    def block(self, k: int) -> np.ndarray:
        begin, middle, end, low = self.layout[k]
        n = min(BLOCK, self.size - k * BLOCK)
        high = (np.flatnonzero(np.unpackbits(self.data[middle:end])) - np.arange(n)).astype(np.uint64)
        bits = np.zeros((n, 64), np.uint8)
        bits[:, 64 - low :] = np.unpackbits(self.data[begin:middle], count=n * low).reshape(n, low)
        lower = np.packbits(bits, axis=1).view(">u8").ravel().astype(np.uint64)
        return (high << np.uint64(low) | lower) + self.heads[k]

    def all(self) -> np.ndarray:
        return np.concatenate([self.block(k) for k in range(len(self.layout))] or [np.zeros(0, np.uint64)])

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The index of each of the ascending values ``wanted``; -1 where it is not held."""
        found = np.full(len(wanted), -1, np.int64)
        edges = np.append(np.searchsorted(wanted, self.heads), len(wanted))
        for k in np.flatnonzero(np.diff(edges)):
            values, part = self.block(k), wanted[edges[k] : edges[k + 1]]
            at = np.searchsorted(values, part)
            hit = values[np.minimum(at, len(values) - 1)] == part
            found[edges[k] : edges[k + 1]][hit] = at[hit] + k * BLOCK
        return found


class Trie(NamedTuple):
    """Word pairs by their last word: the words, where each word's successors
    (the words before it) begin, those successors, and quantised values."""

    words: Ascending
    starts: Ascending
    successors: Ascending
    codes: np.ndarray
    low: float
    step: float

    @staticmethod
    def build(words: np.ndarray, nodes: np.ndarray, contexts: np.ndarray, values: np.ndarray) -> Trie:
        """``words`` ascending; ``nodes`` (word numbers) with their ``contexts`` ascending, one value each."""
        starts = np.searchsorted(nodes, np.arange(len(words) + 1)).astype(np.uint64)
        keys = nodes.astype(np.uint64) << np.uint64(CONTEXT_BITS) | contexts
        low, high = (float(values.min()), float(values.max())) if len(values) else (0.0, 0.0)
        step = (high - low) / 65535 or 1.0
        codes = np.round((values - low) / step).astype(np.uint16)
        return Trie(Ascending(words), Ascending(starts), Ascending(keys), mapped(codes), low, step)

    def lookup(self, words: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        """The value of each pair, NaN where it is not held. Pairs ascend by word, then context."""
        distinct, which = np.unique(words, return_inverse=True)
        node = self.words.find(distinct)
        starts = self.starts.all()
        node[starts[node + 1] == starts[node]] = -1  # no successors to search
        node = node[which]
        values, known = np.full(len(words), np.nan), np.flatnonzero(node >= 0)
        at = self.successors.find(node[known].astype(np.uint64) << np.uint64(CONTEXT_BITS) | contexts[known])
        values[known[at >= 0]] = self.low + self.step * self.codes[at[at >= 0]]
        return values
