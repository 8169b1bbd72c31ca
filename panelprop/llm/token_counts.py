"""Token counts under a unigram vocabulary, without making the tokens.

A text's tokens are the split into vocabulary pieces with the highest sum of
scores. An Aho-Corasick automaton lists the pieces that end at each character;
dynamic programming carries the best score so far and its number of pieces.
Of equal sums the piece that starts first wins, which is what public unigram
tokenizers do, so counts equal theirs.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from panelprop.llm.frames import add_columns

WORD_START = "\u2581"
#: An unknown character scores this much less than the worst piece.
UNKNOWN_PENALTY = 10.0
#: Counts of this many different words are remembered by a task at most.
REMEMBERED_WORDS = 200_000


def read_vocabulary(model_file: str) -> dict[str, float]:
    """Text pieces of a SentencePiece model with unigram log-probabilities.

    The file's scores are ranks, so frequencies are taken to fall with rank by
    Zipf's law: ln(1 / rank), normalised. Word marks and runs of them rank last
    in such files, and are pieces like others. Control, byte and unused pieces
    are left out.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    pieces = [
        (model.get_score(i), model.id_to_piece(i)) for i in ids
        if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))
    ]
    total = math.log(sum(1 / (1 - score) for score, _ in pieces))
    return {piece: -math.log(1 - score) - total for score, piece in pieces}


def word_counter(vocabulary: dict[str, float]) -> Callable[[str], int]:
    """Counts the tokens of one word (a string that is not split beforehand).

    A character that no piece can cover counts as its UTF-8 bytes (byte fallback).
    """
    pieces = ahocorasick.Automaton()
    for piece, score in vocabulary.items():
        pieces.add_word(piece, (len(piece), score))
    pieces.make_automaton()
    unknown = min(vocabulary.values()) - UNKNOWN_PENALTY

    def count(word: str) -> int:
        best, number = [0.0], [0]
        matches = pieces.iter(word)
        end, found = next(matches, (-1, None))
        for at, letter in enumerate(word):
            top, pieces_here = -math.inf, 0
            single = False
            while end == at:  # longest, so first to start, comes first
                size, score = found
                single |= size == 1
                if best[at + 1 - size] + score > top:
                    top, pieces_here = best[at + 1 - size] + score, number[at + 1 - size] + 1
                end, found = next(matches, (-1, None))
            if not single and best[at] + unknown > top:
                top, pieces_here = best[at] + unknown, number[at] + len(letter.encode())
            best.append(top)
            number.append(pieces_here)
        return number[-1]

    return count


def count_tokens(df: DataFrame, vocabulary: dict[str, float], text: str = "text", tokens: str = "n_tokens") -> DataFrame:
    """Append the number of tokens of each text. Null or empty text: 0.

    Spaces become word-start marks and one is put before the text, as such
    tokenizers do. A word runs from its marks to the next mark that follows
    other text, so a run of spaces stays whole; if a piece reaches over such a
    place, texts are not split. Rows are all kept; a column named like
    ``tokens`` is replaced.
    """
    if any(re.search(f"[^{WORD_START}]{WORD_START}", piece) for piece in vocabulary):
        split = re.compile("(?s:.+)")
    elif any("\n" in piece for piece in vocabulary):
        split = re.compile(f"{WORD_START}+[^{WORD_START}]*")
    else:  # no piece crosses a line break, so lines split words
        split = re.compile(f"{WORD_START}+[^{WORD_START}\n]*|[^{WORD_START}\n]+|\n")

    def prepare():
        count, known = word_counter(vocabulary), {}

        def total(whole: str) -> int:
            if not whole:
                return 0
            whole = whole.replace(" ", WORD_START)
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            sum_ = 0
            for word in split.findall(whole if whole[0] == WORD_START else WORD_START + whole):
                n = known.get(word)
                if n is None:
                    n = count(word)
                    if len(word) < 100:
                        known[word] = n
                sum_ += n
            return sum_

        return lambda batch: [pa.array([total(t) for t in batch.column(text).to_pylist()], pa.int64())]

    return add_columns(df, f"`{tokens}` long", prepare, text)
