"""License notices found by template markup.

A template is wording with marked regions: ``<<optional>> ... <<end>>`` may be
left out, and ``<<any N>>`` stands for one to N words of any kind. Each
template becomes an automaton over words; a text matches where all mandatory
words stand in order, with nothing between them but what the regions allow.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from panelprop.llm.frames import add_columns
from panelprop.llm.license_templates import LICENSES, SHORT_NOTICES
from panelprop.llm.words import ALPHANUMERIC, find_words

#: Phrases that name a license, wherever they stand.
PHRASES = (("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"), ("mit license", "mit"))

#: Wording that puts a text under a license.
TEMPLATES = LICENSES + SHORT_NOTICES

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


class Automaton(NamedTuple):
    """``steps[s]`` lists (word or None for any, next state); ``skips[s]`` the
    states reached without a word; the last state accepts."""

    label: str
    steps: list[list[tuple[bytes | None, int]]]
    skips: list[list[int]]
    anchor: bytes

    def reached(self, states: set[int]) -> set[int]:
        states, todo = set(states), list(states)
        while todo:
            for s in self.skips[todo.pop()]:
                if s not in states:
                    states.add(s)
                    todo.append(s)
        return states

    def match_end(self, words: Sequence[bytes], at: int) -> int:
        """Index after the shortest match that begins at word ``at``; -1 if none does."""
        states = self.reached({0})
        for i in range(at, len(words)):
            states = self.reached({to for s in states for word, to in self.steps[s] if word is None or word == words[i]})
            if not states:
                return -1
            if len(self.steps) - 1 in states:
                return i + 1
        return -1


def compile_template(markup: str, label: str) -> Automaton:
    """The automaton of a template; its longest mandatory word becomes the anchor."""
    steps, skips, opened, mandatory = [[]], [[]], None, []

    def state() -> int:
        steps.append([])
        skips.append([])
        return len(steps) - 1

    for mark, count, word in re.findall(r"<<(optional|end|any)(?: (\d+))?>>|(\S+)", markup):
        here = len(steps) - 1
        if word:
            steps[here].append((word.encode(), state()))
            if opened is None:
                mandatory.append(word.encode())
        elif mark == "optional":
            opened = here
        elif mark == "end":
            skips[opened].append(here)
            opened = None
        else:
            ends = []
            for _ in range(int(count)):
                at = len(steps) - 1
                steps[at].append((None, state()))
                ends.append(len(steps) - 1)
            for at in ends[:-1]:
                skips[at].append(ends[-1])
    if not mandatory or opened is not None:
        raise ValueError(f"template {label!r} needs a mandatory word and closed regions")
    return Automaton(label, steps, skips, max(mandatory, key=len))


def scan_licenses(
    df: DataFrame, phrases: Sequence[tuple[str, str]] = PHRASES, templates: Sequence[tuple[str, str]] = TEMPLATES, text: str = "text"
) -> DataFrame:
    """Append what each text says about its license.

    n_words; phrase_places (all places of ``phrases``, overlapping ones too,
    as {start, label}); notices (matches of ``templates`` as {start, end,
    label}, in words from 0). Words are runs of ASCII letters, digits and
    non-ASCII characters; A-Z are lower-cased. Null or empty text: 0 words and
    empty lists. All rows are kept; columns with these names are replaced.
    """
    place = pa.struct([("start", pa.int64()), ("label", pa.string())])
    notice = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string())])

    def prepare():
        simple = [compile_template(*p) for p in phrases]
        marked = [compile_template(*t) for t in templates]
        anchors: Mapping[bytes, None] = dict.fromkeys(a.anchor for a in simple + marked)

        def scan(lowered: bytes) -> tuple[list, list]:
            present = {a for a in anchors if a in lowered}
            tried = [[a for a in group if a.anchor in present] for group in (simple, marked)]
            if not present:
                return [], []
            words = _WORD.findall(lowered)
            firsts = [{word for a in group for s in a.reached({0}) for word, _ in a.steps[s]} for group in tried]
            places, notices = [], []
            for i, word in enumerate(words):
                if word in firsts[0]:
                    places += [{"start": i, "label": a.label} for a in tried[0] if a.match_end(words, i) > 0]
                if word in firsts[1] or None in firsts[1]:
                    notices += [{"start": i, "end": end, "label": a.label} for a in tried[1] if (end := a.match_end(words, i)) > 0]
            return places, notices

        def compute(batch):
            found = [scan((t or "").encode().lower()) for t in batch.column(text).to_pylist()]
            counts = find_words(batch.column(text), ALPHANUMERIC).counts
            return [pa.array(counts, pa.int64()), pa.array([f[0] for f in found], pa.list_(place)), pa.array([f[1] for f in found], pa.list_(notice))]

        return compute

    return add_columns(df, "n_words long, phrase_places array<struct<start:long,label:string>>, notices array<struct<start:long,end:long,label:string>>", prepare, text)
