"""Near-duplicate texts by SimHash: 64-bit fingerprints that differ in few bits.

Fingerprints are searched by the generalised pigeonhole principle. The bits are
cut into partitions; if the partitions' thresholds add up to the allowed
distance minus their number plus one, two similar fingerprints are within the
threshold in at least one partition. Every fingerprint gets its own thresholds:
dynamic programming picks those with the fewest estimated candidates. Bits that
go together share a partition, so that some partitions are far more telling
than others. All candidates are verified.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelprop.llm.components import component_roots
from panelprop.llm.frames import add_columns
from panelprop.operators.joins import skew_safe_join
from panelprop.session import shared_root

BITS = 64
_SEED = 42
_PIECE = 1 << 16  # words hashed at a time
_SPACE = b" \t\n\v\f\r"


def _pieces(text: bytes, size: int = 1 << 20):
    """Cut a text at white space into pieces of about ``size`` bytes."""
    at = 0
    while at < len(text):
        end = min(at + size, len(text))
        while end < len(text) and text[end] not in _SPACE:
            end += 1
        yield text[at:end]
        at = end


def fingerprint(text: bytes, size: int = 3) -> int:
    """Each bit is 1 if it is set in more than half of the hashes of the text's
    runs of ``size`` words (all words if there are fewer). No words: 0."""
    ones, total, rest = np.zeros(BITS, np.int64), 0, []
    for piece in _pieces(text.lower()):  # of bytes: only A-Z change
        words = rest + piece.split()
        runs = map(b" ".join, zip(*(words[k:] for k in range(size))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(_SEED)), np.uint64)
        for k in range(0, len(hashes), _PIECE):
            ones += np.unpackbits(hashes[k : k + _PIECE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total, rest = total + len(hashes), words[len(words) - size + 1 :] if len(words) >= size else words
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(rest), _SEED) if rest else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def add_fingerprints(docs: DataFrame, text: str = "text", to: str = "fingerprint", size: int = 3) -> DataFrame:
    """Append the fingerprint of each text as a signed 64-bit number. Null texts
    are like empty ones; a column named ``to`` is replaced."""

    def compute(batch):
        texts = batch.column(text).cast(pa.large_binary()).to_pylist()
        return [pa.array(np.array([fingerprint(t or b"", size) for t in texts], np.uint64).view(np.int64))]

    return add_columns(docs, f"`{to}` long", lambda: compute, text=text)


def _select(prints: np.ndarray, bits: list[int]) -> np.ndarray:
    """The given bits of each fingerprint as one number."""
    return reduce(lambda value, k: value | ((prints >> np.uint64(bits[k])) & np.uint64(1)) << np.uint64(k), range(len(bits)), np.zeros(len(prints), np.uint64))


def _summed(prints: DataFrame, count, size: int) -> np.ndarray:
    """The sum over all batches of ``count(fingerprints)``, an array of ``size`` numbers."""

    def run(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += count(batch.column(0).to_numpy().view(np.uint64))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["place", "total"])

    out = np.zeros(size, np.int64)
    for place, total in prints.select("fingerprint").mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
        out[place] = total
    return out


def _pairs_set(prints: np.ndarray) -> np.ndarray:
    """How many fingerprints have both bits set, for each pair of bits."""
    ones = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float64)
    return (ones.T @ ones).astype(np.int64).ravel()


def group_bits(both: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Cut the bits into ``parts`` groups of about equal size, each grown from the
    bit with the strongest ties by the bits that correlate most with it."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    ties = np.abs(both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    np.fill_diagonal(ties, 0)
    free, groups = list(range(BITS)), []
    for k in range(parts):
        group = [free.pop(int(np.argmax(ties[np.ix_(free, free)].sum(1))))]
        while len(group) < (BITS + k) // parts:
            group.append(free.pop(int(np.argmax(ties[np.ix_(free, group)].sum(1)))))
        groups.append(group)
    return groups


class Search:
    """Partitions of the bits and what decides the thresholds of a fingerprint.

    How many fingerprints lie within a distance is estimated from the counts of
    all values of each eight bits, as if these were independent.
    """

    def __init__(self, prints: DataFrame, distance: int):
        self.n, self.distance = prints.count(), distance
        parts = min(distance + 2, max(2, BITS // max(1, self.n.bit_length())))  # wider for more fingerprints
        both = _summed(prints, _pairs_set, BITS * BITS).reshape(BITS, BITS)
        self.parts = group_bits(both, self.n, parts)
        self.bytes = [[part[k : k + 8] for k in range(0, len(part), 8)] for part in self.parts]
        every = [bits for part in self.bytes for bits in part]
        counted = _summed(prints, lambda x: np.concatenate([np.bincount(_select(x, b).astype(int), minlength=256) for b in every]), 256 * len(every))
        values = np.arange(256, dtype=np.uint8)
        apart = np.bitwise_count(values[:, None] ^ values)
        near = [np.stack([(counts * (apart == d)).sum(1) for d in range(distance + 1)], 1) / max(self.n, 1) for counts in counted.reshape(-1, 256)]
        self.near = [[near.pop(0) for _ in part] for part in self.bytes]  # share at each distance from each value

    def _costs(self, prints: np.ndarray, part: int) -> np.ndarray:
        """Estimated candidates plus probes for each threshold from -1 (none) up."""
        at = np.zeros((len(prints), self.distance + 1))
        at[:, 0] = self.n
        for bits, share in zip(self.bytes[part], self.near[part]):
            own = share[_select(prints, bits).astype(int)]
            at = np.stack([sum(at[:, i] * own[:, d - i] for i in range(d + 1)) for d in range(self.distance + 1)], 1)
        probes = np.array([comb(len(self.parts[part]), d) for d in range(self.distance + 1)])
        return np.concatenate([np.zeros((len(prints), 1)), np.cumsum(at + probes, 1)], 1)

    def thresholds(self, prints: np.ndarray) -> np.ndarray:
        """The cheapest thresholds (a column for each partition) that add up to
        the distance minus the number of partitions plus one."""
        total = self.distance + 1  # of thresholds, each plus one
        best = np.full((len(prints), total + 1), np.inf)
        best[:, 0], taken = 0, []
        for part in range(len(self.parts)):
            cost = self._costs(prints, part)
            ways = [np.stack([best[:, s - u] + cost[:, u] for u in range(s + 1)], 1) for s in range(total + 1)]
            taken.append(np.stack([w.argmin(1) for w in ways], 1))
            best = np.stack([w.min(1) for w in ways], 1)
        left, rows, out = np.full(len(prints), total), np.arange(len(prints)), []
        for choice in reversed(taken):
            out.append(choice[rows, left])
            left = left - out[-1]
        return np.stack(out[::-1], 1) - 1

    def _key(self, values: np.ndarray, part: int) -> np.ndarray:
        return (values * np.uint64(len(self.parts)) + np.uint64(part)).view(np.int64)

    def places(self, prints: np.ndarray):
        """(fingerprint, key) of each partition's value."""
        for part, bits in enumerate(self.parts):
            yield prints, self._key(_select(prints, bits), part)

    def probes(self, prints: np.ndarray):
        """(fingerprint, key) of all values within the fingerprint's thresholds."""
        allowed = self.thresholds(prints)
        for part, bits in enumerate(self.parts):
            for threshold in range(self.distance + 1):
                chosen = prints[allowed[:, part] == threshold]
                flips = [sum(1 << k for k in flipped) for d in range(threshold + 1) for flipped in combinations(range(len(bits)), d)]
                for flip in flips if len(chosen) else ():
                    yield chosen, self._key(_select(chosen, bits) ^ np.uint64(flip), part)


def _keyed(prints: DataFrame, keys, name: str) -> DataFrame:
    def run(batches):
        for batch in batches:
            for owner, key in keys(batch.column(0).to_numpy().view(np.uint64)):
                yield pa.RecordBatch.from_arrays([pa.array(owner.view(np.int64)), pa.array(key)], [name, "key"])

    return prints.select("fingerprint").mapInArrow(run, f"{name} long, key long")


def similar_fingerprints(prints: DataFrame, distance: int = 2) -> DataFrame:
    """All pairs (a, b), a > b, of distinct fingerprints that differ in 1 to
    ``distance`` bits. A pair can appear more than once."""
    search = Search(prints, distance)
    met = _keyed(prints, search.probes, "a").join(_keyed(prints, search.places, "b"), "key")
    return met.where((F.col("a") > F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b")


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", distance: int = 2) -> DataFrame:
    """One row (key, fingerprint, component_id) for each document.

    Documents are linked if their fingerprints differ in ``distance`` bits at
    most; component_id is the smallest key that links lead to. Texts without
    words (or null) have fingerprint 0 and are linked like others. Rows with a
    null key keep it and take no part in naming groups. Repeated rows are copies
    like others; other columns are ignored. An empty table gives an empty one.
    """
    shared_root(docs.sparkSession)  # checkpoints go to the shared folder
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    known = add_fingerprints(texts).drop("text").checkpoint()
    prints = known.groupBy("fingerprint").agg(F.min("id").alias("least")).checkpoint()  # copies are one from here on
    roots = component_roots(similar_fingerprints(prints))
    named = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = named.groupBy("root").agg(F.min("least").alias("component_id"))
    components = named.join(groups, "root").select("fingerprint", "component_id")
    return skew_safe_join(known, components, ["fingerprint"], "inner").select(F.col("id").alias(key), "fingerprint", "component_id")
