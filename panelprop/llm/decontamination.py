"""Finds benchmark items in training texts, also with some words exchanged.

A spaced seed looks at some positions of a short run of words and ignores the
others, so runs that differ only at ignored positions hash alike. The seed
hashes of texts and items are joined. Each text that shares one with an item is
then laid beside that item around each common hash, word against word, and the
best-matching stretch of that overlap decides.

Texts have about four hashes a word. A bit map of the items' hashes, of bounded
size, first drops nearly all of those that no item has.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from panelprop.llm.frames import add_columns, stored
from panelprop.llm.words import Words, find_words, mix, small_batches
from panelprop.operators.joins import skew_safe_join
from panelprop.session import shared_root

#: Seeds: 1 looks at a word, 0 ignores it. Between them they find passages in
#: which every third, fourth, fifth or a later word is exchanged.
SEEDS = ("11111", "1110111", "110111", "11011011")
#: The least and most bits of the map of hashes: 512 KB and 16 MB. A fuller map drops less; results stay the same.
MAP_BITS = 1 << 22, 1 << 27
#: Items that a text is compared with at a time.
ITEMS = 1000


class Index(NamedTuple):
    """Words of some items and their seed hashes, sorted."""

    words: np.ndarray
    first: np.ndarray
    keys: np.ndarray
    places: np.ndarray


def seed_hashes(words: Words, seed: str, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the seen words of each run within one text, and the runs' first words."""
    n = len(words.hashes) - len(seed) + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    texts = words.texts
    at = np.flatnonzero(texts[:n] == texts[len(seed) - 1 :])
    total = np.full(len(at), salt, np.uint64)
    for k, seen in enumerate(seed):
        if seen == "1":
            total = total * np.uint64(0x9E3779B97F4A7C15) + words.hashes[at + k]
    return mix(total), at


def build_index(texts: pa.Array, seeds: tuple[str, ...] = SEEDS) -> Index:
    words = find_words(texts)
    found = [seed_hashes(words, seed, k) for k, seed in enumerate(seeds)]
    keys, places = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(keys, kind="stable")
    return Index(words.hashes, words.first, keys[order], places[order])


def _best_stretch(same: np.ndarray) -> tuple[int, int]:
    """The stretch [begin, end) with the most matches over mismatches."""
    score = np.concatenate([[0], np.cumsum(np.where(same, 1, -1))])
    end = int(np.argmax(score - np.minimum.accumulate(score)))
    return int(np.argmin(score[: end + 1])), end


def overlaps(words: Words, index: Index, seeds: tuple[str, ...] = SEEDS) -> dict[tuple[int, int], tuple[np.ndarray, int, int]]:
    """For each (text, item) with a seed in common: which words of the item the
    text matches, the first word of the text that does, and how many words
    match in the best single stretch."""
    here, there = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for k, seed in enumerate(seeds):
        keys, at = seed_hashes(words, seed, k)
        low, high = (np.searchsorted(index.keys, keys, side) for side in ("left", "right"))
        many = high - low
        here.append(np.repeat(at, many))
        there.append(index.places[np.repeat(high - np.cumsum(many), many) + np.arange(many.sum())])
    here, there = np.concatenate(here), np.concatenate(there)
    text, item = (np.searchsorted(first, x, "right") - 1 for first, x in ((words.first, here), (index.first, there)))
    found: dict[tuple[int, int], tuple[np.ndarray, int, int]] = {}
    for t, i, shift in np.unique(np.stack([text, item, here - there], axis=1), axis=0).tolist():
        head, tail = int(index.first[i]), int(index.first[i + 1])
        begin, end = max(head, int(words.first[t]) - shift), min(tail, int(words.first[t + 1]) - shift)
        same = words.hashes[begin + shift : end + shift] == index.words[begin:end]
        a, b = _best_stretch(same)
        matched, start, most = found.get((t, i), (np.zeros(tail - head, bool), len(words.hashes), 0))
        matched[begin + a - head : begin + b - head] |= same[a:b]
        found[t, i] = matched, min(start, begin + a + shift - int(words.first[t])), max(most, int(same[a:b].sum()))
    return found


def _hashes(df: DataFrame, name: str, seeds: tuple[str, ...], present: np.ndarray | None = None) -> DataFrame:
    """One row (``name``, key) for each seed hash of each ``text`` of ``df``, of
    those that the bit map ``present`` holds."""

    def run(batches):
        for batch in small_batches(batches, "text"):
            words = find_words(batch.column("text"))
            for k, seed in enumerate(seeds):
                keys, at = seed_hashes(words, seed, k)
                if present is not None:
                    place = keys & np.uint64(len(present) * 64 - 1)
                    held = (present[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
                    keys, at = keys[held], at[held]
                owner = batch.column(name).take(pa.array(np.searchsorted(words.first, at, "right") - 1))
                yield pa.RecordBatch.from_arrays([owner, pa.array(keys.view(np.int64))], [name, "key"])

    return df.select(name, "text").mapInArrow(run, f"{name} long, key long")


def _bit_map(keys: DataFrame) -> np.ndarray:
    """Which low bits of ``key`` occur, 64 places a number."""
    least, most = MAP_BITS
    bits = min(most, max(least, 1 << (16 * keys.count()).bit_length()))
    place = F.col("key").bitwiseAND(bits - 1)
    found = keys.groupBy(F.shiftright(place, 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, int(key & 63)))").alias("bits")).toArrow()
    present = np.zeros(bits // 64, np.uint64)
    present[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return present


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", min_words: int = 8, min_percent: int = 50,
    min_stretch: int = 40, seeds: tuple[str, ...] = SEEDS,
) -> DataFrame:
    """Append ``leaks`` to each document: the items it holds, with how much of them.

    An item counts as held if at least ``min_words`` of its words and
    ``min_percent`` of them all are matched in stretches where matches prevail,
    or if ``min_stretch`` words are matched in one such stretch, however long
    the item is. Items of fewer than ``min_words`` words count if they are
    matched whole; those of fewer than five are not looked for.
    Each entry has the item's id, the number of matched words and the text's
    first matching word. Words are split at ASCII white space, A-Z lower-cased.
    Null or empty texts and items hold nothing. All rows are kept, repeated
    ones too; a column named ``leaks`` is replaced.
    """
    shared_root(docs.sparkSession)  # checkpoints go to the shared folder
    docs = docs.drop("leaks")
    texts = docs.select(F.xxhash64(text).alias("doc"), F.col(text).alias("text"))
    items = benchmark.where(F.col(text).isNotNull()).select(F.col(item).alias("item"), F.col(text).alias("text")).distinct()
    items = items.withColumn("entry", F.xxhash64("item", "text")).checkpoint()
    keys = _hashes(items, "entry", seeds).distinct().checkpoint()
    hits = _hashes(texts, "doc", seeds, _bit_map(keys)).distinct().checkpoint()
    pairs = skew_safe_join(hits, keys, ["key"], "inner").select("doc", "entry").distinct().checkpoint()

    blocks = pairs.groupBy("doc").agg(F.ceil(F.count(F.lit(1)) / ITEMS).alias("blocks"))
    named = skew_safe_join(pairs, items.withColumnRenamed("text", "words"), ["entry"], "inner").join(blocks, "doc")
    wanted = named.groupBy("doc", F.pmod("entry", "blocks").alias("block")).agg(F.collect_list(F.struct("item", "words")).alias("items"))

    kind = benchmark.schema[item].dataType
    fields = f"struct<item:{kind.simpleString()},matched:bigint,start:bigint>"
    entry = pa.list_(pa.struct([("item", to_arrow_type(kind)), ("matched", pa.int64()), ("start", pa.int64())]))

    def compare(batch):
        some = pc.list_flatten(batch.column("items"))
        near = pa.table({"item": some.field("item"), "words": some.field("words")}).group_by(["item", "words"]).aggregate([])
        index, leaks = build_index(near["words"].combine_chunks(), seeds), [[] for _ in range(batch.num_rows)]
        for (t, i), (matched, start, most) in overlaps(find_words(batch.column("text")), index, seeds).items():
            needed = max(min(min_words, len(matched)), len(matched) * min_percent / 100)
            if matched.sum() >= needed or most >= min_stretch:
                leaks[t].append({"item": near["item"][i].as_py(), "matched": int(matched.sum()), "start": start})
        return [pa.array(leaks, entry)]

    found = add_columns(texts.join(stored(wanted.drop("block"), "items-to-compare"), "doc"), f"leaks array<{fields}>", lambda: compare)
    found = found.select("doc", F.explode("leaks").alias("leak")).distinct().groupBy(F.col("doc").alias("_doc")).agg(F.collect_list("leak").alias("leaks"))
    return docs.join(stored(found, "leaks"), F.xxhash64(text) == F.col("_doc"), "left").select(*docs.columns, F.coalesce("leaks", F.array().cast(f"array<{fields}>")).alias("leaks"))
