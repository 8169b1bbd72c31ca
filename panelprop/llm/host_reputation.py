"""Page filtering by address rules and, where none fits, by host reputation.

Outcomes of judged pages are counted per host. A host's share of good pages is
shrunk to that of its registered domain, the domain's to that of its suffix,
and the suffix's to the overall share, each by a beta prior whose weight is
estimated from how much more the units differ than chance would make them. A
page passes if the lower bound of its host's posterior share is high enough.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelprop.operators.joins import skew_safe_join
from panelprop.session import shared_root

#: Bounds of a prior's weight, in pages.
MIN_WEIGHT, MAX_WEIGHT = 2.0, 1000.0

_SECOND_LEVELS = {
    "ar": "com edu gob net org", "au": "asn com edu gov id net org", "br": "com edu gov net org", "cn": "ac com edu gov net org",
    "co": "com edu gov net org", "hk": "com edu gov idv net org", "id": "ac co go or sch web", "il": "ac co gov muni net org",
    "in": "ac co edu firm gen gov ind net nic org res", "jp": "ac ad co ed go gr lg ne or", "ke": "ac co go ne or", "kr": "ac co go ne or pe re",
    "mx": "com edu gob net org", "my": "com edu gov net org", "ng": "com edu gov net org", "nz": "ac co geek govt net org school",
    "pe": "com edu gob net org", "ph": "com edu gov net org", "pk": "com edu gov net org", "pl": "com edu gov net org", "sa": "com edu gov net org",
    "sg": "com edu gov net org", "th": "ac co go in net or", "tr": "com edu gov net org", "tw": "com edu gov idv net org", "ua": "com edu gov net org",
    "uk": "ac co gov ltd me net nhs org plc police sch", "vn": "com edu gov net org", "za": "ac co gov net org web",
}
#: Common suffixes of more than one label under which sites are registered.
PUBLIC_SUFFIXES = tuple(f"{name}.{country}" for country, names in _SECOND_LEVELS.items() for name in names.split())


class Rule(NamedTuple):
    """Fits pages of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_address(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path. Null, or no ``://``: both empty."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return _lower(part(1)), part(2)


def fitting_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest fitting rule as (rule, verdict), or null."""
    longest = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in reversed(longest):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def _names(host: Column, suffixes: Sequence[str]) -> list[tuple[Column, Column]]:
    """For each level below the whole table (suffix, registered domain, host): a
    host's name there, and on the level above. The suffix is the longest of
    ``suffixes`` that fits, or else the last label; the domain has one label more."""
    last = lambda labels: F.substring_index(host, ".", -labels)
    suffix, domain = last(1), last(2)
    for labels in sorted({s.count(".") + 1 for s in suffixes} - {1}):
        fits = last(labels).isin([s for s in suffixes if s.count(".") + 1 == labels])
        suffix, domain = F.when(fits, last(labels)).otherwise(suffix), F.when(fits, last(labels + 1)).otherwise(domain)
    return [(suffix, F.lit("")), (domain, suffix), (host, domain)]


def host_shares(pages: DataFrame, host: str = "host", good: str = "good", suffixes: Sequence[str] = PUBLIC_SUFFIXES) -> DataFrame:
    """Beta posterior (alpha, beta) of each host's share of good pages.

    ``good`` is true, false or null (not judged). Hosts without a judged page
    get what their domain, suffix or the whole table suggests. ``suffixes`` are
    the public suffixes of more than one label, in lower case. Rows with a null
    host are skipped; repeated rows count each time.
    """
    shared_root(pages.sparkSession)  # checkpoints go to the shared folder
    hosts = pages.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("unit")).agg(F.count_if(F.col(good)).alias("k"), F.count(F.col(good)).alias("n"))
    hosts = hosts.checkpoint()
    k, n, mean = F.col("k"), F.col("n"), F.col("mean")
    good_pages, judged = hosts.agg(F.coalesce(F.sum("k"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    overall, known = F.lit((good_pages + 1) / (judged + 2)), None
    for own, above in _names(F.col("unit"), suffixes):
        units = hosts.groupBy(own.alias("unit"), above.alias("above")).agg(F.sum("k").alias("k"), F.sum("n").alias("n"))
        units = units.withColumn("mean", overall) if known is None else units.join(known, "above")
        # With prior weight w, a unit's squared gap to its expectation is 1 + (n - 1) / (w + 1) times what chance alone gives.
        gap = F.pow(k - n * mean, 2) / (n * mean * (1 - mean))
        excess, room = units.where(n > 0).agg(F.sum(gap - 1), F.sum(n - 1)).first()
        weight = min(MAX_WEIGHT, max(MIN_WEIGHT, room / excess - 1)) if excess and excess > 0 else MAX_WEIGHT
        posterior = units.select("unit", (k + weight * mean).alias("alpha"), (n - k + weight * (1 - mean)).alias("beta"))
        known = posterior.select(F.col("unit").alias("above"), (F.col("alpha") / (F.col("alpha") + F.col("beta"))).alias("mean"))
    return posterior.withColumnRenamed("unit", host)


def judge_pages(
    pages: DataFrame, rules: Sequence[Rule] = RULES, url: str = "url", min_share: float = 0.4, deviations: float = 1.0,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Append host, path, rule, verdict (allow or block) and share_bound.

    Pages that a rule fits get its verdict and serve as judged outcomes for the
    rest. Others pass if their host's mean share of good pages, less
    ``deviations`` posterior standard deviations, is ``min_share`` or more.
    Addresses without a host are blocked unless a rule fits. All rows are
    kept; columns that bear a new column's name are replaced.
    """
    new = ("host", "path", "rule", "verdict", "share_bound")
    host, path = split_address(F.col(url))
    address = pages.select(*[c for c in pages.columns if c.lower() not in new], host.alias("host"), path.alias("path"))
    judged = address.withColumn("_rule", fitting_rule(F.col("host"), F.col("path"), rules))
    shares = host_shares(judged.select("host", (F.col("_rule.verdict") == "allow").alias("good")), suffixes=suffixes)
    alpha, beta = F.col("alpha"), F.col("beta")
    mean = alpha / (alpha + beta)
    bounds = shares.select("host", (mean - deviations * F.sqrt(mean * (1 - mean) / (alpha + beta + 1))).alias("share_bound"))
    by_host = F.when((F.col("share_bound") >= min_share) & (F.col("host") != ""), "allow").otherwise("block")
    out = skew_safe_join(judged, bounds, ["host"], "inner", spread_by=address.columns)  # one host may have most pages
    return out.select(*address.columns, F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", by_host).alias("verdict"), "share_bound")
