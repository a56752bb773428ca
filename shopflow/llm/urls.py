"""Which web pages to keep, judged by their address alone.

Rules for hosts and paths come first. Where none fits, a weighted vocabulary
decides: an Aho-Corasick automaton finds its terms anywhere in the address, each
counts only as a word of its own, and one strict term or several different soft
ones block the page.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms that block a page on their own, and terms that do so together.
STRICT = (
    "adserver", "adservers", "adservice", "casino", "cialis", "clickbait", "escorts", "hentai", "linkfarm", "popunder", "porn", "porno",
    "sexcam", "spam", "spammer", "spammers", "viagra", "warez", "xxx",
)
SOFT = (
    "ad", "ads", "adult", "advert", "advertising", "adverts", "affiliate", "affiliates", "backlinks", "banner", "banners", "bet", "bets",
    "betting", "bonus", "cheap", "click", "clicks", "dating", "free", "hot", "jackpot", "loan", "loans", "meds", "nude", "pharmacy", "pills",
    "pixel", "poker", "popup", "popups", "promo", "replica", "sex", "slots", "sponsored", "telemetry", "track", "tracker", "trackers",
    "tracking", "win", "x",
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def blocked_by_terms(
    url: Column, strict: Sequence[str] = STRICT, soft: Sequence[str] = SOFT, soft_needed: int = 2
) -> Column:
    """Whether an address has a strict term or ``soft_needed`` different soft ones.

    A term counts where no letter touches it, a soft one only outside the query, whose
    parameters say little about the page. Null addresses have none.
    """

    def judge(url: str, terms: ahocorasick.Automaton) -> bool:
        url, found = url.lower(), set()
        fragment = len(url.partition("#")[0])
        query = len(url[:fragment].partition("?")[0])
        for end, (term, is_strict) in terms.iter(url):
            around = url[max(0, end - len(term)) : end - len(term) + 1] + url[end + 1 : end + 2]
            if not any(c.isalpha() for c in around):
                if is_strict:
                    return True
                if not query < end < fragment:
                    found.add(term)
        return len(found) >= soft_needed

    @F.pandas_udf("boolean")
    def blocked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms = ahocorasick.Automaton()
        for term in (*soft, *strict):
            terms.add_word(term, (term, term in strict))
        terms.make_automaton()
        for urls in batches:
            yield pd.Series([judge(url or "", terms) for url in urls], dtype=bool)

    return blocked(url)


def judge_pages(pages: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages`` (page_id, url).

    ``rules`` maps ``host/path`` to ``allow`` or ``block``: a rule fits its host and
    all subdomains if the page's path starts with the rule's, and the longest wins.
    Addresses that are null or lack ``://`` have an empty host and path and fit none.
    """
    judged = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule = F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        host, slash, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        rule = F.when(fits, F.lit(text)).otherwise(rule)
    verdict = F.when(blocked_by_terms(F.col("url")), "block").otherwise("allow")
    for action in ("allow", "block"):
        verdict = F.when(F.col("rule").isin([r for r in rules if rules[r] == action]), action).otherwise(verdict)
    return judged.withColumn("rule", rule).select("page_id", "host", "path", "rule", verdict.alias("verdict"))
