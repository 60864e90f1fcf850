"""URL verdicts from host and path rules, and from a weighted vocabulary where no rule fits.

The vocabulary has strict terms, one of which is enough to block a URL, and soft
terms, of which several distinct ones are needed.  All terms are found in one
pass over the URL by an Aho-Corasick automaton; a hit counts only as a whole word.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRICT_TERMS = ("casino", "casinos", "cialis", "escorts", "gambling", "hentai", "jackpot", "malware", "phishing", "porn",
                "porno", "slots", "sportsbook", "viagra", "warez", "xxx")
SOFT_TERMS = ("ad", "ads", "adult", "bet", "bets", "betting", "bonus", "cheap", "click", "crack", "dating", "deals", "farm",
              "free", "keygen", "loan", "loans", "payday", "pharmacy", "pills", "poker", "sex", "spam", "track", "tracker",
              "tracking", "win", "winner", "x")
# Hosts and path starts with a fixed verdict.
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
         ("block", "net/fr/"))


def split_url(url: str | None) -> tuple[str, str]:
    """Host in lower case (A-Z) and path; both empty without ``://``."""
    if not url or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1].split("?", 1)[0].split("#", 1)[0]
    host, slash, path = rest.partition("/")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in host), slash + path


class UrlJudge:
    """Rules by host, and the automaton of all terms."""

    def __init__(self, rules, strict, soft, soft_needed: int):
        self.rules: dict[str, list[tuple[str, str, str]]] = {}
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            self.rules.setdefault(host, []).append((slash + path, rule, verdict))
        self.needed = soft_needed
        self.terms = ahocorasick.Automaton()
        for term in {*strict, *soft}:
            self.terms.add_word(term, (term, term in strict))
        self.terms.make_automaton()

    def rule_for(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule for the host or a domain above it whose path begins the URL's; of two, the longer host's."""
        fits, rest = [], host
        while True:
            fits += [(len(rule), len(rest), rule, verdict) for start, rule, verdict in self.rules.get(rest, ())
                     if path.startswith(start)]
            _, dot, rest = rest.partition(".")
            if not dot:
                return max(fits)[2:] if fits else None

    def blocked_by_terms(self, text: str) -> bool:
        soft = set()
        for end, (term, strict) in self.terms.iter(text):
            before, after = text[end - len(term):end - len(term) + 1] if end >= len(term) else "", text[end + 1:end + 2]
            if not before.isalnum() and not after.isalnum():
                if strict:
                    return True
                soft.add(term)
        return len(soft) >= self.needed

    def judge(self, url: str | None) -> tuple[str, str, str | None, str]:
        host, path = split_url(url)
        if found := self.rule_for(host, path):
            return host, path, *found
        return host, path, None, "block" if self.blocked_by_terms((url or "").lower()) else "allow"


def judge_urls(pages: DataFrame, rules=RULES, strict=STRICT_TERMS, soft=SOFT_TERMS, soft_needed: int = 2) -> DataFrame:
    """Host, path, fitting rule and verdict (allow or block) of every page's URL.

    Null URLs and those without ``://`` have neither host nor path.  Terms count
    anywhere in the URL, also in its query and fragment.  One row per row of ``pages``; other columns are ignored.
    """

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        judge_one = UrlJudge(rules, strict, soft, soft_needed).judge
        for batch in batches:
            yield pd.DataFrame([judge_one(url) for url in batch], columns=["host", "path", "rule", "verdict"], dtype=object)

    return pages.select("page_id", judge("url").alias("v")).select("page_id", "v.*")
