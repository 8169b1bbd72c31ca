"""Small texts for the tests, odd ones included. All content is made up."""

import random

WORDS = "the of and data House maison straße niño 42 x7 license mit apache gnu cc by alpha beta gamma delta epsilon zeta eta theta".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return "".join(pick.choice(WORDS) + pick.choice([" ", " ", " ", " ", "\n", "  ", "\t", ". ", "!\n\n", "\u00a0", "\u2003"]) for _ in range(n))


ODD = [
    None, "", " ", "\n\n", "word", "it's we'll I'D 12345", "a" * 3000, "é" * 1200, "#$% &|<>*", "x y z " * 2000, "naïve 漢字かな交じり文 emoji 🙂🙂 end",
    "line one\nline one\n line one\nline one \n", "\x1c\x1d mixed\x85control\x0bspaces\x0c", "tail space ", "  head space", "▁ mark ▁x", "<|endoftext|> plain",
]


def odd_rows() -> list[tuple]:
    """(doc_id, text, source, score): nulls, repeats and a column that outputs may clash with."""
    texts = ODD + [prose(s, n) for s, n in ((1, 5), (2, 80), (3, 700), (4, 9000))]
    rows = [(i, t, None if i % 7 == 3 else f"s{i % 3}", "old") for i, t in enumerate(texts)]
    return rows + [rows[5], rows[5], (None, "no id here", "s1", "old")]


SCHEMA = "doc_id long, text string, source string, score string"
