"""Links texts whose sets of word runs are alike, through groups of similar texts.

1. Equal sets count once. Each set is known by its smallest shingle hashes.
2. Texts that share one of these are brought together. Two sets with a Jaccard
   similarity of 0.8 lack a common one among their twelve smallest with a
   probability of 0.2^12, and smaller sets than that are covered whole.
   Shingles that very many texts hold bring together only texts that largely
   consist of such shingles.
3. What comes together is partitioned into groups of similar texts, and each
   group's union of shingles is compared with every text: no member can share
   more than the union does. Only groups that can hold a link are opened, and
   exact set sizes decide.
4. Connected components of the links, with their smallest document id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelprop.llm.components import component_roots
from panelprop.llm.frames import add_columns
from panelprop.llm.words import find_words, mix, range_hashes, windows
from panelprop.session import shared_root

#: Hashes that a set is known by, those used to bring texts together, and the
#: number of texts from which on a shingle counts as common.
SKETCH, KEYS, COMMON = 32, 12, 256
#: Texts and shingles that are compared in one task; more are split into pairs of parts.
PART_TEXTS, PART_SHINGLES = 1024, 400_000
#: Similar texts in one group of the token-group matrix.
GROUP = 16

_TEXT_BITS = np.uint64(16)  # of a sort key; the others hold the shingle


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, ascending, and where each text's begin.

    A shingle is a 48-bit hash of ``size`` words in a row; a text with fewer
    words has one of them all, a text without words none.
    """
    words = find_words(column)
    hashes, at = windows(words, size)
    texts = words.texts[at] if len(at) else at
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    whole = range_hashes(words.hashes, words.first[short], words.first[short + 1])
    keys = np.concatenate([texts, short]).astype(np.uint64) << (np.uint64(64) - _TEXT_BITS) | np.concatenate([hashes, whole]) >> _TEXT_BITS
    keys.sort()
    keys = keys[np.flatnonzero(np.diff(keys, prepend=~keys[:1]))]
    first = np.searchsorted(keys >> (np.uint64(64) - _TEXT_BITS), np.arange(len(column) + 1))
    return keys & np.uint64((1 << 48) - 1), first


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.view(np.int64)))


def _contents(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values))])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _overlaps(tokens: np.ndarray, starts: np.ndarray, sets: list[np.ndarray], weight: np.ndarray, bits: int) -> np.ndarray:
    """How many tokens of each of ``sets`` are in each text, whose tokens start at ``starts``.

    All sets are counted in one pass, each in ``bits`` bits of a sum. ``weight``
    is zero for every token, before and after."""
    place = np.arange(len(sets), dtype=np.uint64)[:, None] * np.uint64(bits)
    for own, bit in zip(sets, place):
        weight[own] += np.uint64(1) << bit
    sums = np.add.reduceat(weight[tokens], starts)
    for own in sets:
        weight[own] = 0
    return sums >> place & np.uint64((1 << bits) - 1)


def linked(values: np.ndarray, first: np.ndarray, part: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links (text, text) that connect all sets with a similarity of ``percent`` or more.

    Texts are taken to be in one of two parts; with both present, only links
    between the parts are looked for. Links inside what is already connected
    are left out.
    """
    sizes = np.diff(first)
    _, tokens = np.unique(values, return_inverse=True)
    owner, n = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), len(sizes)
    root, found, across = np.arange(n), [], len(np.unique(part)) > 1
    order = np.lexsort((sizes, tokens[first[:-1]], part))  # similar texts often have the same smallest shingle
    mark, weight = np.zeros(tokens.max() + 1, bool), np.zeros(tokens.max() + 1, np.uint64)
    bits = int(sizes.max()).bit_length()
    lanes = 64 // bits
    for begin in range(0, n, GROUP):
        group = order[begin : begin + GROUP]
        mark[:] = False
        mark[np.concatenate([tokens[first[d] : first[d + 1]] for d in group])] = True
        inside = mark[tokens]
        shared = np.bincount(owner[inside], minlength=n)
        # A similar member is at least percent of the text's size, and the overlap percent of the union.
        least = np.maximum(sizes[group].min(), sizes * percent // 100)
        able = shared * (100 + percent) >= percent * (sizes + least)
        held = None
        for some in np.split(group, range(lanes, len(group), lanes)):
            if (root[able] == root[some[0]]).all() and (root[some] == root[some[0]]).all():
                continue
            if held is None:
                held = np.flatnonzero(inside & able[owner])
                texts, starts = np.unique(owner[held], return_index=True)
                held = tokens[held]
            overlaps = np.zeros((len(some), n), np.int64)
            overlaps[:, texts] = _overlaps(held, starts, [tokens[first[d] : first[d + 1]] for d in some], weight, bits)
            for d, counts in zip(some, overlaps):
                alike = able & ((part != part[d]) | (not across)) & (counts * 100 >= percent * (sizes + sizes[d] - counts))
                for q in np.flatnonzero(alike & (root != root[d])):
                    if root[q] != root[d]:
                        found.append((int(d), int(q)))
                        root[root == root[q]] = root[d]
    return found


def comparisons(met: DataFrame) -> DataFrame:
    """How the texts of each key (key, texts, shingles) are compared: (key, parts, batch).

    Texts of a key with more than one part are split, and pairs of parts are
    compared on their own. Other keys share batches, so that there are as many
    as the shingles need, however many keys there are."""
    shared_root(met.sparkSession)  # checkpoints go to the shared folder
    parts = F.ceil(F.greatest(F.col("texts") / PART_TEXTS, F.col("shingles") / PART_SHINGLES)).cast("int")
    met = met.select("key", "shingles", parts.alias("parts")).checkpoint()
    small = met.where("parts = 1").agg(F.sum("shingles")).first()[0] or 0
    batch = F.when(F.col("parts") == 1, -1 - F.pmod(F.xxhash64("key"), F.lit(small // PART_SHINGLES + 1))).otherwise(F.col("key"))
    return met.select("key", "parts", batch.alias("batch"))


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One row (key, n_shingles, component_id) for each document.

    Texts are linked if their shingle sets have a Jaccard similarity of
    ``percent`` or more; component_id is the smallest key that links lead to.
    Words are split at ASCII white space, A-Z lower-cased. Texts without words
    are linked with nothing. Rows with a null key are left out of the links and
    get a null component; repeated rows are copies like others.
    """
    shared_root(docs.sparkSession)  # checkpoints go to the shared folder

    def sketch(batch):
        values, first = shingle_sets(batch.column(text), size)
        n = np.diff(first)
        kept = np.minimum(n, SKETCH)
        begin = np.concatenate([[0], np.cumsum(kept)])
        at = np.repeat(first[:-1] - begin[:-1], kept) + np.arange(begin[-1])
        return [pa.array(n.astype(np.int64)), pa.array(_contents(values, first)), _lists(values[at], begin)]

    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    known = add_columns(texts, "n long, content long, keys array<long>", lambda: sketch).drop("text").checkpoint()
    sets = known.where("n > 0 and id is not null").groupBy("content").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("keys").alias("keys")).checkpoint()

    # The keys that each set is compared by: shared ones, and common ones only if they prevail.
    keys = sets.select("content", "n", F.size("keys").alias("held"), F.explode("keys").alias("key"))
    counts = keys.groupBy("key").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    own = keys.join(counts, "key").groupBy("content").agg(F.first("n").alias("n"), F.first("held").alias("held"), F.sort_array(F.collect_list(F.struct("key", "texts"))).alias("k"))
    rare, common = F.filter("k", lambda k: k["texts"] <= COMMON), F.filter("k", lambda k: k["texts"] > COMMON)
    chosen = F.concat(F.slice(rare, 1, KEYS), F.when(F.size(common) * 10 >= F.col("held") * 3, F.slice(common, 1, KEYS)).otherwise(F.slice("k", 1, 0)))
    places = own.select("content", "n", F.explode(chosen.getField("key")).alias("key")).checkpoint()

    # Of keys that bring the same texts together, one is enough.
    met = places.groupBy("key").agg(F.count(F.lit(1)).alias("texts"), F.sum("n").alias("shingles"), F.bit_xor("content").alias("all")).where("texts > 1")
    met = comparisons(met.groupBy("texts", "shingles", "all").agg(F.min("key").alias("key")))
    part = F.pmod(F.xxhash64("content", "key"), F.col("parts")).cast("int")
    tasks = places.join(met, "key").withColumn("part", part)
    tasks = tasks.select("content", "key", "batch", "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    task = F.struct("key", "batch", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part")
    wanted = tasks.groupBy("content").agg(F.collect_list(task).alias("tasks")).join(sets.select("content", "id"), "content")

    def whole(batch):
        values, first = shingle_sets(batch.column("text"), size)
        return [pa.array(_contents(values, first)), _lists(values, first)]

    opened = add_columns(texts.join(wanted.withColumnRenamed("content", "wanted"), "id"), "content long, shingles array<long>", lambda: whole)
    opened = opened.where("content = wanted").select("content", "shingles", F.explode("tasks").alias("t")).select("content", "shingles", "t.*")

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("key").combine_chunks()
        lists = table["shingles"].combine_chunks()
        values, first = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
        names, part, key = (table[c].to_numpy() for c in ("content", "part", "key"))
        begins, ends = np.flatnonzero(np.diff(key, prepend=-1)), [np.zeros((0, 2), np.int64)]
        for begin, end in zip(begins, np.append(begins[1:], len(key))):
            found = linked(values[first[begin] : first[end]], first[begin : end + 1] - first[begin], part[begin:end], percent)
            ends.append(names[begin:end][np.array(found, np.int64).reshape(-1, 2)])
        a, b = np.concatenate(ends).T
        return pa.table({"a": a, "b": b})

    links = opened.groupBy("batch", "low", "high").applyInArrow(link, "a long, b long")
    roots = component_roots(links)
    named = sets.select("content", "id").join(roots.withColumnRenamed("node", "content"), "content")
    least = named.groupBy("root").agg(F.min("id").alias("component"))
    components = sets.join(roots.withColumnRenamed("node", "content"), "content", "left").join(least, "root", "left")
    components = components.select("content", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("n") == 0, F.col("id")).when(F.col("id").isNotNull(), F.col("component"))
    return known.join(components, "content", "left").select(F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"))
