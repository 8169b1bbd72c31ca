"""Operators over whole tables: shards, leaks, quality, reputation."""

import random
from collections import Counter
from itertools import product

from pyspark.sql import functions as F

from panelprop.llm import decontamination, hilbert, host_reputation, quality_classifier
from tests.llm.texts import SCHEMA, odd_rows, prose


def test_hilbert_curve_visits_every_cell_by_single_steps(spark):
    for n, bits in ((2, 3), (3, 2), (2, 1)):
        cells = spark.createDataFrame(list(product(range(1 << bits), repeat=n)), ", ".join(f"c{i} int" for i in range(n)))
        rows = cells.withColumn("at", hilbert.hilbert_index([F.col(c) for c in cells.columns], bits)).orderBy("at").collect()
        assert [r["at"] for r in rows] == list(range(1 << (bits * n)))
        assert all(sum(abs(a - b) for a, b in zip(x[:n], y[:n])) == 1 for x, y in zip(rows, rows[1:]))


def test_shards_are_equal_and_gapless(spark):
    docs = spark.createDataFrame(odd_rows() * 3, SCHEMA)
    for shards in (1, 4, 8, 100):
        rows = hilbert.assign_shards(docs, ["source", "doc_id"], shards).collect()
        sizes = Counter(r.shard for r in rows)
        assert len(rows) == docs.count() and max(sizes.values()) - min(sizes.get(s, 0) for s in range(shards)) <= 1
        assert all(sorted(r.slot for r in rows if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert hilbert.assign_shards(docs.limit(0), ["source"], 4).count() == 0


def test_shards_can_be_told_by_texts_with_a_common_beginning(spark):
    sources = [f"https://www.example.org/{x}" for x in "abcd"]
    rows = [(s, i) for s in sources for i in range(100)] + [(None, 1)]
    docs = spark.createDataFrame(rows, "source string, size int")
    for dimensions, most in ((["source"], 2), (["source", "size"], 3)):
        shards = Counter()
        for r in hilbert.assign_shards(docs, dimensions, 8).select("shard", "source").where("source is not null").distinct().collect():
            shards[r.shard] += 1
        assert max(shards.values()) <= most and sum(shards.values()) <= 16
    assert hilbert.text_quantiles(docs, F.coalesce("source", F.lit("")), 4) == sources[:3]


def test_long_parts_and_short_items_are_leaks(spark):
    # Made up: a long item of which a text holds 90 words, a part too small to count, and items of few words.
    long, short = [f"exam{k}" for k in range(200)], "which five words are these"
    items = spark.createDataFrame([(1, " ".join(long)), (2, short), (3, "four words only here")], "item_id long, text string")
    texts = [prose(1, 50) + " " + " ".join(long[30:120]), prose(2, 50) + " " + short, prose(3, 50) + " " + " ".join(long[:30]), "which five words are those", prose(4, 90)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(x["item"], x["matched"]) for x in r.leaks] for r in decontamination.find_leaks(docs, items).collect()}
    assert got == {0: [(1, 90)], 1: [(2, 5)], 2: [], 3: [], 4: []}


def plain_leaks(text: str, items: dict[int, str]) -> list[tuple]:
    """Items of a text by laying each beside it in every position."""
    words, found = text.lower().split(), []
    for i, item in items.items():
        item, matched, starts, most = item.lower().split(), set(), [], 0
        for shift in range(-len(item), len(words)):
            same = {k: words[k + shift] == item[k] for k in range(len(item)) if 0 <= k + shift < len(words)}
            if not any(all(same.get(k + j, False) for j, seen in enumerate(seed) if seen == "1") and k + len(seed) - 1 in same for seed in decontamination.SEEDS for k in same):
                continue
            stretches = [(a, b) for a in same for b in range(a + 1, max(same) + 2)]
            a, b = min(stretches, key=lambda x: (-sum(1 if same[k] else -1 for k in range(*x)), x[1], x[0]))
            matched |= {k for k in range(a, b) if same[k]}
            starts.append(a + shift)
            most = max(most, sum(same[k] for k in range(a, b)))
        if starts and (len(matched) >= max(min(8, len(item)), len(item) / 2) or most >= 40):
            found.append((i, len(matched), min(starts)))
    return found


def test_leaks_equal_those_of_all_positions(spark, monkeypatch):
    # Made up of few words, so that texts and items have many runs in common.
    pick = random.Random(3)
    draw = lambda n: " ".join(pick.choice("one two three".split()) for _ in range(n))
    items = {i: draw(pick.randrange(5, 24)) for i in range(12)}
    texts = [draw(pick.randrange(0, 50)) for _ in range(40)]
    docs, benchmark = (spark.createDataFrame(list(x), "item_id long, text string") for x in (enumerate(texts), items.items()))
    monkeypatch.setattr(decontamination, "ITEMS", 2)
    got = decontamination.find_leaks(docs.union(docs), benchmark).collect()
    assert len(got) == 80 and sum(len(r.leaks) for r in got) > 80
    for r in got:
        assert sorted(tuple(x) for x in r.leaks) == plain_leaks(texts[r.item_id], items)


def test_leaks_are_found_with_exchanged_words_and_clean_texts_are_not(spark, monkeypatch):
    items = [(i, " ".join(f"q{i}w{k}" for k in range(12 + i))) for i in range(10)] + [(50, None), (51, ""), (52, "two words")]
    rows, want = [], {}
    for i, item in items[:10]:
        for gap in (0, 3, 4, 5, 7):
            words = [f"other{k}" if gap and k % gap == gap - 1 else w.upper() for k, w in enumerate(item.split())]
            rows.append((len(rows), f"{prose(i, 60)} {' '.join(words)} {prose(gap, 40)}"))
            want[len(rows) - 1] = [i]
    rows += [(len(rows) + k, prose(90 + k, 300)) for k in range(5)] + [(900, None), (901, "")]
    docs, benchmark = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for bits in (decontamination.MAP_BITS, (64, 64)):  # the second map is full
        monkeypatch.setattr(decontamination, "MAP_BITS", bits)
        found = decontamination.find_leaks(docs, benchmark).collect()
        assert len(found) == len(rows)
        assert {r.doc_id: [x["item"] for x in r.leaks] for r in found if r.leaks} == want
    assert all(not r.leaks for r in decontamination.find_leaks(docs, benchmark.limit(0)).collect())


def test_quality_is_learned_and_probable(spark):
    # Made up: bad texts are shouted or full of symbols.
    pick = random.Random(5)
    rows = []
    for i in range(600):
        text = prose(i, pick.randrange(20, 200))
        bad = i % 5 == 0
        rows.append((i, text.upper().replace(" ", "!! ") if bad and i % 2 else text.replace(" ", "%%% ") if bad else text, int(not bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = docs.select("doc_id", "quality").where("doc_id % 3 != 0").unionByName(spark.createDataFrame([(None, 1), (3, None)], "doc_id long, quality int"))
    model = quality_classifier.fit(docs, labels, "quality", F.col("doc_id") % 4 == 0)
    held = quality_classifier.score(docs.where("doc_id % 3 = 0"), model).collect()
    assert all((r.score >= 0.3) == (r.quality == 1) for r in held)
    odd = quality_classifier.score(spark.createDataFrame(odd_rows(), SCHEMA), model).collect()
    assert len(odd) == len(odd_rows()) and all(0 <= r.score <= 1 for r in odd)
    empty = quality_classifier.fit(docs, labels.limit(0), "quality", F.lit(False))
    assert quality_classifier.score(docs.limit(1), empty).first().score == 0.5


def test_addresses_and_rules(spark):
    rows = [
        ("http://a.ORG/x?y#z", "a.org", "/x", "org/", "allow"), ("https://Example.org/es/1", "example.org", "/es/", "example.org/es/", "block"),
        ("https://w.example.org/en/12#t", "w.example.org", "/en/12", "example.org/en/1", "block"), ("x://a.com/fr/", "a.com", "/fr/", "com/fr/", "allow"),
        ("x://com/de/9", "com", "/de/9", "com/de/", "block"), ("x://dotcom", "dotcom", "", None, None), ("x://a.org?q=/es/", "a.org", "", None, None),
        (None, "", "", None, "block"), ("no scheme/x", "", "", None, "block"), ("x://a.org/es/", "a.org", "/es/", "org/", "allow"), ("a\nb://c.net/\nd?", "c.net", "/\nd", None, None),
    ]
    # the path of a rule must be the start of the page's path
    rows[1] = ("https://Example.org/es/1", "example.org", "/es/1", "example.org/es/", "block")
    pages = spark.createDataFrame([(i, r[0], "old") for i, r in enumerate(rows)] * 2, "page_id long, url string, Verdict string")
    got = host_reputation.judge_pages(pages).collect()
    assert len(got) == 2 * len(rows)
    for r in got:
        _, host, path, rule, verdict = rows[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule) and (verdict is None or r.verdict == verdict) and r.verdict in ("allow", "block")


def test_shares_shrink_towards_the_domain(spark):
    rows = [("good.x.com", True)] * 50 + [("bad.x.com", False)] * 50 + [("one.y.com", False)] + [("many.y.com", True)] * 40 + [("new.y.com", None)]
    a = {r.host: r.alpha / (r.alpha + r.beta) for r in host_reputation.host_shares(spark.createDataFrame(rows, "host string, good boolean")).collect()}
    assert a["bad.x.com"] < 0.2 < a["one.y.com"] < a["new.y.com"] < a["many.y.com"]
    assert a["good.x.com"] > 0.9


def test_sites_under_a_suffix_of_two_labels_are_kept_apart(spark):
    rows = [(f"{name}.{site}.{suffix}", site == "good") for name in "abc" for site in ("good", "bad") for suffix in ("co.uk", "city.example.jp") for _ in range(30)]
    rows += [(f"new.{site}.{suffix}", None) for site in ("good", "bad") for suffix in ("co.uk", "city.example.jp")]
    pages = spark.createDataFrame(rows, "host string, good boolean")
    a = {r.host: r.alpha / (r.alpha + r.beta) for r in host_reputation.host_shares(pages, suffixes=["co.uk", "city.example.jp"]).collect()}
    assert all(a[f"new.bad.{suffix}"] < 0.2 and a[f"new.good.{suffix}"] > 0.8 for suffix in ("co.uk", "city.example.jp"))
    b = {r.host: r.alpha / (r.alpha + r.beta) for r in host_reputation.host_shares(pages).collect()}
    assert b["new.bad.co.uk"] < 0.2 and b["new.good.co.uk"] > 0.8
