"""Fingerprints and near-duplicate groups against plain versions."""

import random
import re

import numpy as np
import xxhash

from panelprop.llm import simhash
from tests.llm.texts import SCHEMA, odd_rows, prose


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints):
    """The smallest key reachable from each, by comparing all pairs."""
    root = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rows = odd_rows()[:-1]
    for i in range(40):  # made-up near copies: one word of a long text is exchanged
        words = prose(i % 8, 600).split(" ")
        words[i] = "changed"
        rows.append((100 + i, " ".join(words), None, None))
    docs = spark.createDataFrame([*rows, (None, "no key", None, None)], SCHEMA).repartition(4)
    prints = {r[0]: _fingerprint(r[1]) for r in rows}
    want = _groups(prints)
    found = simhash.similar_groups(docs).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        if r.doc_id is not None:
            assert (r.fingerprint % (1 << 64), r.component_id) == (prints[r.doc_id], want[r.doc_id])
    assert len(set(want.values())) < len(want) - 20
    assert simhash.similar_groups(docs.limit(0)).count() == 0


def test_long_texts_are_read_in_pieces():
    text = prose(1, 400_000)
    assert len(text) > 2 << 20 and simhash.fingerprint(text.encode()) == _fingerprint(text)


def test_all_pairs_within_the_distance_are_found(spark):
    """Fingerprints with biased and tied bits, in clusters."""
    pick = random.Random(3)
    prints = set()
    for _ in range(150):
        base = sum(1 << b for b in range(64) if pick.random() < (0.95 if b % 3 else 0.4))
        base = base | 0xFF << 8 if base & 1 else base & ~(0xFF << 8)
        prints |= {base, *(base ^ sum(1 << pick.randrange(64) for _ in range(pick.randrange(1, 4))) for _ in range(6))}
    prints = np.array([p % (1 << 64) for p in prints], np.uint64).view(np.int64)
    table = spark.createDataFrame([(int(p),) for p in prints], "fingerprint long")
    for distance in (1, 2, 4):
        apart = np.bitwise_count((prints[:, None] ^ prints).view(np.uint64))
        want = {(int(prints[i]), int(prints[j])) for i, j in zip(*np.nonzero(apart <= distance)) if prints[i] > prints[j]}
        assert {tuple(r) for r in simhash.similar_fingerprints(table, distance).collect()} == want


def test_thresholds_follow_the_estimates(spark):
    """Where the first half of the bits is the same everywhere, only the others are probed."""
    pick = random.Random(1)
    table = spark.createDataFrame([(pick.getrandbits(32),) for _ in range(5000)], "fingerprint long")
    search = simhash.Search(table, 2)
    prints = np.array([r[0] for r in table.collect()], np.int64).view(np.uint64)
    allowed = search.thresholds(prints)
    assert (allowed.sum(1) == 2 - len(search.parts) + 1).all()
    constant = [k for k, part in enumerate(search.parts) if min(part) >= 32]
    assert constant and (allowed[:, constant] == -1).all()
