"""Log-probabilities of texts under a word-pair model learned from the same table.

For a pair that training texts hold, P(w | v) = (c(v w) + a P(w)) / (c(v) + a(v)),
for any other a(v) P(w) / (c(v) + a(v)), with c the counts in training texts,
P(w) the smoothed share of w among their words, a(v) about as many as the
different words that follow v, and a the least a(v). After each v these add up
to 1 at most, and to 1 where a(v) is the least.

The log-probability of a text is a sum of terms for each word: all occurrences
of a word, from training and scored texts alike, meet in one of many shards. A
shard builds the trie of its pairs, looks its occurrences up in it, and returns
a sum for each text. A shard knows c(v) of its own words, so it also adds the
term log(c(v) + a(v)) of the pair that v begins. What it lacks is a(v) for the
new pairs that end in its words: it returns their first words with the text,
and a join with the vocabulary adds those terms. No task needs the whole model,
which grows with the corpus.

Words that would fill a shard are split by the word before. There are at most
eight for each shard; all shards get their counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelprop.llm.elias_fano import CONTEXT_BITS, Trie
from panelprop.llm.words import find_words, mix, small_batches
from panelprop.session import shared_root

#: Stand for the place before the first word and the one after the last.
START, END = mix(np.array([101, 102], np.uint64))
#: Word occurrences of a shard, and the least a(v).
SHARD_WORDS, PRIOR = 3_000_000, 10.0
_CONTEXT = np.uint64((1 << CONTEXT_BITS) - 1)


def _occurrences(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, word before, text number) of all words and ends, in text order."""
    words = find_words(column)
    now = np.insert(words.hashes, words.first[1:], END)
    before = np.concatenate([[START], now[:-1]])
    before[words.first[:-1] + np.arange(len(column))] = START
    return now, before, np.repeat(np.arange(len(column)), words.counts + 1)


def _count_words(batches):
    for batch in small_batches(batches, "text", 16 << 20):
        words, counts = np.unique(_occurrences(batch.column("text"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def _pack(now, before, text, keys, train):
    """Occurrences of one shard in few bytes, sorted by word: runs of equal words,
    five bytes for the word before and two for the text."""
    begin = np.flatnonzero(np.diff(now, prepend=~now[:1]))
    present = np.flatnonzero(np.bincount(text, minlength=len(keys)))
    number = np.zeros(len(keys), np.uint16)
    number[present] = np.arange(len(present))
    context = np.ascontiguousarray(before.view(np.uint8).reshape(-1, 8)[:, : CONTEXT_BITS // 8])
    runs = np.diff(np.append(begin, len(now))).astype(np.uint32)
    return [x.tobytes() for x in (now[begin], runs, context, number[text], keys[present], train[present])]


#: Pairs that are looked up at a time.
_LOOKUP = 1 << 19
#: What a shard adds up for each text.
_SUMS = {"key": "long", "tokens": "int", "known": "int", "copies": "int", "base": "float", "pairs": "float"}
_TOTALS = {"key": "int64", "tokens": "int64", "known": "int64", "copies": "int64", "base": "float64", "pairs": "float64"}
_PACKED = ["words", "runs", "contexts", "texts", "keys", "train"]


def _unpack(table: pa.Table):
    """The word of each run, and for each occurrence its run, context and text; keys and training marks of texts."""
    column = lambda name, kind: [np.frombuffer(x.as_buffer(), kind) for x in table[name]]
    keys = column("keys", np.int64)
    offset = np.cumsum([0] + [len(k) for k in keys])
    text = np.concatenate([t.astype(np.int64) + o for t, o in zip(column("texts", np.uint16), offset)])
    low = np.concatenate(column("contexts", np.uint8)).reshape(-1, CONTEXT_BITS // 8)
    context = np.zeros((len(low), 8), np.uint8)
    context[:, : low.shape[1]] = low
    runs = np.concatenate(column("runs", np.uint32))
    return np.concatenate(column("words", np.uint64)), runs, context.view(np.uint64).ravel(), text, np.concatenate(keys), np.concatenate(column("train", bool))


def score_texts(df: DataFrame, train: Column, text: str = "text") -> DataFrame:
    """Append n_tokens, n_known, train_tokens, base_score and score to ``df`` without its text.

    Tokens are words (split at ASCII white space, A-Z lower-cased) and one end
    for each text. The model learns from rows where the Boolean ``train``
    holds. n_known: tokens that occur there; train_tokens: how many there are;
    base_score: log10 probability with single words only; score: with pairs.
    Null text: like an empty one, just the end. All rows are kept, repeated
    ones too; columns that bear a new column's name are replaced.
    """
    shared_root(df.sparkSession)  # checkpoints go to the shared folder
    new = ("n_tokens", "n_known", "train_tokens", "base_score", "score", text.lower())
    kept = [F.col(c) for c in df.columns if c.lower() not in new]
    key = F.xxhash64(*[F.col(c) for c in df.columns])
    texts = df.select(F.col(text).alias("text"), key.alias("key"), F.coalesce(train, F.lit(False)).alias("train"))

    vocabulary = texts.where("train").select("text").mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    shards = total * 5 // 4 // SHARD_WORDS + 1
    parts = 4 * shards  # of the texts, to add up what the shards found
    end = int(END.view(np.int64))
    top = vocabulary.where((F.col("n") * (8 * shards) > total) | (F.col("word") == end)).toArrow()
    words, counts = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy().astype(np.uint64)
    ends = int(counts[words == END].sum())
    known = np.stack([np.append(words, START), np.append(counts, np.uint64(ends))], axis=1)  # each text has one start
    known = known[np.argsort(known[:, 0])]
    growth = np.log(max(distinct, 2)) / np.log(max(total, 3))  # different words grow with all words to this power
    weights = np.maximum(PRIOR, known[:, 1].astype(float) ** growth)
    start = weights[np.searchsorted(known[:, 0], START)]
    by_context = np.argsort(known[:, 0] & _CONTEXT)
    contexts_known, context_weights = (known[:, 0] & _CONTEXT)[by_context], weights[by_context]
    mass = total + 0.5 * (distinct + 1)

    def shard_of(now: np.ndarray, before: np.ndarray) -> np.ndarray:
        spread = np.where(np.isin(now, known[:, 0]), mix(now ^ before), now)
        return (spread >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)

    def deal(batches):
        for batch in small_batches(batches, "text", 8 << 20):
            now, before, owner = _occurrences(batch.column("text"))
            shard = shard_of(now, before)
            order = np.argsort(shard << np.uint64(44) | now >> np.uint64(20), kind="stable")
            order = order[np.lexsort((now[order], shard[order]))] if shards >= 1 << 20 else order
            now, before, owner, shard = now[order], before[order], owner[order], shard[order].astype(np.int64)
            keys, marks = batch.column("key").to_numpy(), batch.column("train").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(shard, prepend=-1, append=-1))
            for a, b in zip(cuts, cuts[1:]):
                packed = _pack(now[a:b], before[a:b], owner[a:b], keys, marks)
                yield pa.RecordBatch.from_arrays([pa.array(shard[a : a + 1]), *[pa.array([x], pa.binary()) for x in packed]], ["shard", *_PACKED])

    def score(table: pa.Table) -> pa.Table:
        words, runs, context, text, keys, marks = _unpack(table)
        words, node = np.unique(words, return_inverse=True)
        node = np.repeat(node, runs)
        learned = marks[text]
        single = np.bincount(node[learned], minlength=len(words)).astype(float)
        at = np.searchsorted(words, known[:, 0])
        here = words[np.minimum(at, len(words) - 1)] == known[:, 0]
        single[at[here]] = known[here, 1]
        follow = np.maximum(PRIOR, single**growth)
        share = (single + 0.5) / mass

        pair = node.astype(np.uint64) << np.uint64(CONTEXT_BITS) | context
        order = np.argsort(pair)
        first = np.flatnonzero(np.diff(pair[order], prepend=~pair[order[:1]]))
        count = np.add.reduceat(learned[order].astype(np.int64), first)
        pairs, held = pair[order[first]], count > 0
        del pair  # the arrays below are as long again

        nodes, contexts = (pairs >> np.uint64(CONTEXT_BITS)).astype(np.int64), pairs & _CONTEXT
        trie = Trie.build(words, nodes[held], contexts[held], np.log10(count[held] + PRIOR * share[nodes[held]]))
        del held, count
        value, new = np.empty(len(pairs), np.float32), np.empty(len(pairs), bool)
        for begin in range(0, len(pairs), _LOOKUP):
            part = slice(begin, begin + _LOOKUP)
            found = trie.lookup(words[nodes[part]], contexts[part])
            at = np.minimum(np.searchsorted(contexts_known, contexts[part]), len(contexts_known) - 1)
            listed = contexts_known[at] == contexts[part]
            value[part] = np.where(np.isnan(found), np.log10(share[nodes[part]] * np.where(listed, context_weights[at], 1.0)), found)
            new[part] = np.isnan(found) & ~listed  # their a(v) is added later
        del nodes, contexts
        times = np.diff(np.append(first, len(order)))
        lacking = order[np.repeat(new, times)]
        terms = np.empty(len(order))
        terms[order] = np.repeat(value, times)

        end = words[node] == END
        terms -= np.where(end, np.log10(ends + start), np.log10(single + follow)[node])  # a text's start counts with its end
        add = lambda x, kind: np.bincount(text, weights=x, minlength=len(keys)).astype(kind)
        sums = [*(add(x, np.int32) for x in (None, single[node] > 0, end)), *(add(x, np.float32) for x in (np.log10(share)[node], terms))]

        def by_part(owners: np.ndarray, columns: dict[str, np.ndarray]) -> dict[str, pa.Array]:
            """The columns as one list for each part of the texts."""
            part = (mix(owners.view(np.uint64)) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            cuts = pa.array(np.searchsorted(part[order], np.arange(parts + 1)), pa.int32())
            return {name: pa.ListArray.from_arrays(cuts, pa.array(x[order])) for name, x in columns.items()}

        owners = keys[text[lacking]]
        gaps = by_part(owners, {"owners": owners, "gaps": context[lacking].view(np.int64)})
        return pa.table({"part": range(parts)} | by_part(keys, dict(zip(_SUMS, (keys, *sums)))) | gaps)

    def total_up(table: pa.Table) -> pa.Table:
        columns = {name: pc.list_flatten(table[name]) for name in _SUMS}
        columns |= {name: column.cast(_TOTALS[name]) for name, column in columns.items()}
        grouped = pa.table(columns).group_by("key").aggregate([(name, "sum") for name in list(_SUMS)[1:]]).sort_by("key")
        grouped = grouped.rename_columns([name.removesuffix("_sum") for name in grouped.column_names]).select(list(_SUMS))
        owners, gaps = (pc.list_flatten(table[name]).to_numpy() for name in ("owners", "gaps"))
        order = np.argsort(owners)
        cuts = np.append(np.searchsorted(owners[order], grouped["key"].to_numpy()), len(order))
        return grouped.append_column("gaps", pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(gaps[order])))

    packed = texts.mapInArrow(deal, "shard long, " + ", ".join(f"{c} binary" for c in _PACKED))
    lists = ", ".join(f"{c} array<{kind}>" for c, kind in _SUMS.items())
    scored = packed.groupBy("shard").applyInArrow(score, f"part long, {lists}, owners array<long>, gaps array<long>")
    sums = scored.groupBy("part").applyInArrow(total_up, "key long, tokens long, known long, copies long, base double, pairs double, gaps array<long>").checkpoint()

    counts = vocabulary.groupBy(F.col("word").bitwiseAND(int(_CONTEXT)).alias("gap")).agg(F.max("n").alias("n"))
    weight = F.greatest(F.lit(PRIOR), F.pow(F.coalesce("n", F.lit(0)).cast("double"), F.lit(float(growth))))
    later = sums.select("key", F.explode("gaps").alias("gap")).join(counts, "gap", "left").groupBy("key").agg(F.sum(F.log10(weight)).alias("later"))
    sums = sums.drop("gaps").join(later, "key", "left").withColumn("pairs", F.col("pairs") + F.coalesce("later", F.lit(0.0)))
    sums = sums.select([F.col(c).alias(f"_text_{c}") for c in sums.columns])  # ``df`` may have columns of these names
    each = lambda c: F.col(f"_text_{c}") / F.col("_text_copies")
    return df.select(key.alias("_text_key"), *kept).join(sums, "_text_key").select(
        *[c for c in kept], each("tokens").cast("long").alias("n_tokens"), each("known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), each("base").alias("base_score"), each("pairs").alias("score"),
    )
