"""Per-text operators against plain Python versions."""

import hashlib
import os
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from panelprop.llm import byte_bpe, license_markup, license_templates, token_counts
from tests.llm.texts import SCHEMA, odd_rows

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


def test_bpe_equals_the_tokenizer_and_decodes_to_the_text(spark, docs):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    bpe = byte_bpe.encoding(ranks)
    for chunk, overlap in ((1 << 16, 1 << 10), (500, 60), (37, 12)):  # whole, and in many chunks
        rows = byte_bpe.decode(byte_bpe.encode(docs, ranks, chunk_chars=chunk, overlap_chars=overlap), ranks).collect()
        assert Counter((r.doc_id, r.text, r.score) for r in rows) == Counter((i, t, c) for i, t, _, c in odd_rows())
        for r in rows:
            ids = bpe.encode_ordinary(r.text or "")
            assert bytes(r.ids) == b"".join(i.to_bytes(4, "little") for i in ids), r.text
            assert bytes(r.decoded) == (r.text or "").encode()
    assert byte_bpe.encode(docs.limit(0), ranks).count() == 0


def test_long_runs_are_encoded_and_texts_without_spaces_are_split(spark):
    # Made up: pages that are one run of a million equal characters, and prose without a space.
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    unsplit = byte_bpe.encoding(ranks, r"(?s).+")
    packed = lambda *parts: b"".join(i.to_bytes(4, "little") for p in parts for i in unsplit.encode_ordinary(p))
    many = 1_000_000
    want = {
        " " * many: packed(" " * many), "x" + "\n" * many + "y": packed("x", "\n" * (many - 1), "\n", "y"), "a" * many: packed("a" * many),
        "x  " + " " * many + "y!": packed("x", " " * (many + 1), " y", "!"),
    }
    rows = byte_bpe.decode(byte_bpe.encode(spark.createDataFrame([(t,) for t in want], "text string"), ranks), ranks).collect()
    assert len(rows) == 4
    for r in rows:
        assert bytes(r.decoded) == r.text.encode() and bytes(r.ids) == want[r.text]
    dense = "".join(f"word{i},don't''sTop{i}漢字。" for i in range(3000))
    pieces = byte_bpe.split_long(spark.createDataFrame([("k", dense)], "key string, text string"), "key", "text", 1000, 50).orderBy("_piece").collect()
    assert "".join(p.text for p in pieces) == dense and len(pieces) == -(-len(dense) // 1000)


def test_token_counts_equal_the_unigram_tokenizer(spark, docs):
    vocabulary = {"▁": -3.0, "▁the": -2.0, "▁th": -2.5, "e": -1.5, "a": -2.0, "aa": -4.0, "aaa": -6.0, "li": -2.0, "ce": -2.0, "nse": -2.0, "lice": -4.0, "t": -2.0, "h": -2.5, "s": -2.0, "x": -3.0}
    made = [(p, s) for p, s in vocabulary.items()]
    bytes_ = [(f"<0x{b:02X}>", -50.0) for b in range(256)]
    exact = Tokenizer(models.Unigram([("<unk>", 0.0), *made, *bytes_], 0, True))
    exact.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    rows = token_counts.count_tokens(docs, vocabulary | {"<unused>": -40.0}).collect()
    assert len(rows) == len(odd_rows())
    for r in rows:
        assert r.n_tokens == len(exact.encode(r.text or "", add_special_tokens=False).ids), repr((r.text or "")[:50])


def test_marks_and_runs_of_spaces_are_pieces(spark, docs):
    vocabulary = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    made = spark.createDataFrame([("in 2021",), ("x" + " " * 16 + "y",), ("a\n    b  漢字 " + " " * 40,)], "text string")
    bytes_ = [(f"<0x{b:02X}>", -50.0) for b in range(256)]
    for pieces in (vocabulary, vocabulary | {"of▁the": -3.0}):  # the second has a piece over two words
        exact = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces.items(), *bytes_], 0, True))
        exact.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=False)
        rows = token_counts.count_tokens(made.unionByName(docs.select("text")), pieces).collect()
        assert [r.n_tokens for r in rows[:2]] == [6, 3]
        for r in rows:
            assert r.n_tokens == len(exact.encode(r.text or "", add_special_tokens=False).ids), repr((r.text or "")[:50])


def _measures(text):
    text = text or ""
    words = SPACED.findall(text)
    lines = [x for x in text.split("\n") if SPACED.search(x)]
    runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_license_places_and_notices(spark, docs):
    found = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for r in license_markup.scan_licenses(docs).collect():
        words = found.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        want = sorted((i, label) for phrase, label in license_markup.PHRASES for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split())
        assert r.n_words == len(words) and sorted((p.start, p.label) for p in r.phrase_places) == want


@pytest.mark.parametrize(
    "text, labels",
    [
        ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"]),
        ("licensed under the APACHE license 2.0", ["apache-2.0"]),
        ("licensed under the apache foundation license 2.0", []),
        ("Released under the MIT License.", ["mit-notice"]),
        ("Released under the terms of the MIT License.", ["mit-notice"]),
        ("Released under the terms of MIT License.", []),
        ("Copyright (c) 2020 Some Person. All rights reserved.", ["copyright-notice", "all-rights-reserved"]),
        ("Copyright one two three four five six seven eight nine. All rights reserved.", ["all-rights-reserved"]),
    ],
)
def test_templates(spark, text, labels):
    row = license_markup.scan_licenses(spark.createDataFrame([(text,)], "text string")).first()
    assert [n.label for n in row.notices] == labels


MIT = """Copyright (c) 2020 Some Person

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU General Public License for more details."""


def test_whole_licenses_match_and_altered_ones_do_not(spark):
    # Each template's own mandatory words make a text of it; every one of them matters.
    made = {}
    for markup, label in license_templates.LICENSES:
        words = re.sub(r"<<optional>>.*?<<end>>", "", markup, flags=re.S)
        made[label] = re.sub(r"<<any \d+>>", "some name", words).split()
    texts = [(label, " ".join(words), True) for label, words in made.items()] + [("mit-text", MIT, True), ("gpl-3.0-notice", GPL, True)]
    texts += [(label, " ".join([*words[:i], "changed", *words[i + 1 :]]), False) for label, words in made.items() for i in range(0, len(words), 9) if words[i] not in ("some", "name")]
    texts += [("mit-text", MIT.replace("substantial", "small"), False), ("gpl-3.0-notice", GPL.replace("version 3", "version 2"), False)]
    whole = {label for _, label in license_templates.LICENSES}
    for r in license_markup.scan_licenses(spark.createDataFrame(texts, "label string, text string, matches boolean")).collect():
        assert {n.label for n in r.notices} & whole == ({r.label} if r.matches else {"gpl-2.0-notice"} if "version 2 of" in r.text and r.label == "gpl-3.0-notice" else set()), r.text[:80]


def test_digest_of_ids_is_of_little_endian_integers(spark):
    from panelprop.llm import queries

    row = queries.bpe_digests(spark.createDataFrame([(1, "a b")], "doc_id long, text string")).first()
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    packed = b"".join(i.to_bytes(4, "little") for i in byte_bpe.encoding(ranks).encode_ordinary("a b"))
    assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (len(packed) // 4, hashlib.sha256(packed).hexdigest(), hashlib.sha256(b"a b").hexdigest())
