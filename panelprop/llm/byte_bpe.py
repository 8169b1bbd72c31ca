"""Byte-level BPE encoding and decoding of texts of any length.

Long texts are cut into overlapping chunks that different tasks split into
pre-tokens. A pre-token is a run of characters of one kind, so a task that
starts in the middle of one finds the true boundaries from the next one on:
where two chunks agree on a boundary in the text they share, the text is cut.
The pieces between such cuts are encoded in parallel, and their ids in order
are those of the whole text.
"""

from __future__ import annotations

import base64
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelprop.llm.frames import add_columns
from panelprop.llm.words import small_batches

#: Splits a text into the pre-tokens that are merged one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts with more characters are encoded in chunks of this size.
CHUNK_CHARS = 1 << 16
#: How much of the next chunk each chunk holds as well.
OVERLAP_CHARS = 1 << 10
#: Longer runs of white space exceed what the tokenizer's pattern engine can undo.
_LONG_SPACE = regex.compile(r"\s{65536,}")


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a ``.tiktoken`` rank file: token bytes to id."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def encoding(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte_bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encoder(ranks: dict[bytes, int]) -> Callable[[str], list[int]]:
    """A function from text to ids, for runs of white space of any length too."""
    bpe, unsplit = encoding(ranks), encoding(ranks, r"(?s).+")

    def encode_text(text: str) -> list[int]:
        ids, done = [], 0
        for run in _LONG_SPACE.finditer(text) if len(text) >= 1 << 16 else ():
            end = run.end() - (run.end() < len(text))  # the last space goes with the text after it
            ids += bpe.encode_ordinary(text[done : run.start()]) + unsplit.encode_ordinary(text[run.start() : end])
            done = end
        return ids + bpe.encode_ordinary(text[done:])

    return encode_text


def shared_boundaries(chunk: str, size: int, overlap: int, pattern: regex.Pattern) -> tuple[list[int], list[int]]:
    """Where pre-tokens begin in the text shared with the chunk before (from the
    chunk's start) and with the one after (from that one's start).

    The last two characters are left out: what follows them could move a
    boundary. Of the first list only boundaries at white space are kept if
    there are any, for on these all versions of Unicode agree.
    """
    starts = [m.start() for m in pattern.finditer(chunk)]
    head = [s for s in starts if 0 < s < overlap]
    return [s for s in head if chunk[s].isspace()] or head, [s - size for s in starts if size <= s < len(chunk) - 2]


def split_long(texts: DataFrame, key: str, text: str, size: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """Cut each text (one row for each ``key``) between pre-tokens: key, _piece (its number), text.

    Chunks without a common boundary lie in one long pre-token and stay together.
    """

    def cut_all(batches):
        for batch in small_batches(batches, text):
            for k, whole in zip(batch.column(key).to_pylist(), batch.column(text).to_pylist()):
                parts = [whole[at : at + size + overlap] for at in range(0, len(whole), size)]
                yield pa.RecordBatch.from_arrays([pa.array([k] * len(parts)), pa.array(range(len(parts)), pa.int32()), pa.array(parts)], [key, "_part", text])

    def prepare():
        pattern = regex.compile(SPLIT_PATTERN)

        def mark(batch):
            found = [shared_boundaries(t, size, overlap, pattern) for t in batch.column(text).to_pylist()]
            return [pa.array([f[i] for f in found], pa.list_(pa.int32())) for i in (0, 1)]

        return mark

    chunks = texts.select(key, text).mapInArrow(cut_all, f"`{key}` string, _part int, `{text}` string").repartition(key, "_part")
    chunks = add_columns(chunks, "_head array<int>, _tail array<int>", prepare, text)
    in_order = Window.partitionBy(key).orderBy("_part")  # boundaries only, no texts
    cuts = chunks.select(key, "_part", F.get(F.array_intersect("_head", F.lag("_tail").over(in_order)), F.lit(0)).alias("_cut"))
    cuts = cuts.select(key, "_part", F.coalesce("_cut", F.lit(0)).alias("_from"), F.coalesce(F.lead("_cut").over(in_order), F.lit(0)).alias("_more"), F.count("_cut").over(in_order).alias("_piece"))
    own = F.substring(text, F.col("_from") + 1, F.lit(size) + F.col("_more") - F.col("_from"))
    slices = chunks.select(key, "_part", text).join(cuts, [key, "_part"]).groupBy(key, "_piece").agg(F.array_sort(F.collect_list(F.struct("_part", own.alias("own")))).alias("_own"))
    return slices.select(key, "_piece", F.array_join("_own.own", "").alias(text))


def encode(
    df: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids", chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS
) -> DataFrame:
    """Append the token ids of each text: binary, four little-endian bytes an id.

    Null or empty text: no bytes. Strings of special tokens are ordinary text.
    Every row is kept, repeated ones too; a column named like ``ids`` is
    replaced. Of long texts that are equal, one is encoded. A single pre-token
    of any length, such as a million letters or spaces, is encoded by one task.
    """

    def prepare():
        encode_text = encoder(ranks)
        return lambda batch: [pa.array([np.array(encode_text(t or ""), "<u4").tobytes() for t in batch.column(text).to_pylist()], pa.binary())]

    size, kept = F.coalesce(F.char_length(text), F.lit(0)), [c for c in df.columns if c.lower() != ids.lower()]
    short = add_columns(df.where(size <= chunk_chars), f"`{ids}` binary", prepare, text)
    long = df.where(size > chunk_chars).withColumn("_key", F.sha2(text, 256))
    pieces = split_long(long.select("_key", text).dropDuplicates(["_key"]), "_key", text, chunk_chars, overlap_chars)
    pieces = add_columns(pieces, "_ids binary", prepare, text).select("_key", F.struct("_piece", F.hex("_ids").alias("ids")).alias("_coded"))
    whole = pieces.groupBy("_key").agg(F.sort_array(F.collect_list("_coded")).alias("_coded"))
    whole = whole.select("_key", F.unhex(F.array_join("_coded.ids", "")).alias(ids))
    return short.unionByName(long.select("_key", *kept).join(whole, "_key").drop("_key"))


def decode(df: DataFrame, ranks: dict[bytes, int], ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Append the bytes that each row's packed ids stand for. Null: no bytes.

    Token bytes are joined as they are: a single token may hold part of a
    character, so only whole texts are sure to be valid UTF-8.
    """

    def prepare():
        token = {rank: piece for piece, rank in ranks.items()}
        return lambda batch: [pa.array([b"".join(map(token.__getitem__, np.frombuffer(x or b"", "<u4").tolist())) for x in batch.column(ids).to_pylist()], pa.binary())]

    return add_columns(df, f"`{decoded}` binary", prepare, ids)
