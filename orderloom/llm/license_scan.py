"""Licence texts inside documents, by patience alignment.

Words that occur once in both the text and a licence template are anchors.  The
longest run of anchors in the same order is kept, and the gaps between them are
aligned the same way; the aligned share of the template is its coverage.

Words of a licence that stands in the text several times are no anchors, so the
text is first cut into its copies, and each is aligned alone.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.license_texts import LICENSES
from orderloom.llm.texts import LOWER_ALPHANUMERIC, utf8

FOUND = "array<struct<license:string,coverage:double,first_word:long,last_word:long>>"
# What a word of the template adds to a copy's score, and what a strange word between two of them takes.
MATCH, GAP = 10, 1


def longest_rise(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence of pairs, given in the order of their first places, whose second places rise."""
    tops: list[int] = []
    last: list[int] = []
    before = [-1] * len(pairs)
    for i, (_, place) in enumerate(pairs):
        pile = bisect_left(tops, place)
        before[i] = last[pile - 1] if pile else -1
        tops[pile:pile + 1], last[pile:pile + 1] = [place], [i]
    out, i = [], last[-1] if last else -1
    while i >= 0:
        out.append(pairs[i])
        i = before[i]
    return out[::-1]


def align(text: list[bytes], template: list[bytes]) -> list[tuple[int, int]]:
    """Places (in text, in template) of aligned words, in order."""
    matches: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        # Equal words at both ends of a gap are aligned as they stand.
        while a < b and c < d and text[a] == template[c]:
            matches.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            matches.append((b, d))
        ours, theirs = Counter(text[a:b]), Counter(template[c:d])
        place = {text[i]: i for i in range(a, b) if ours[text[i]] == 1}
        anchors = longest_rise(sorted((place[template[j]], j) for j in range(c, d)
                                      if theirs[template[j]] == 1 and template[j] in place))
        if anchors:
            matches += anchors
            ends = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(ends, ends[1:], strict=False) if i + 1 < k and j + 1 < m]
    return sorted(matches)


def copies(text: list[bytes], places: Mapping[bytes, list[int]], length: int, needed: int) -> list[tuple[int, int]]:
    """Stretches (start, stop) of the text that each may hold one copy of a template, in order.

    They do not overlap, and the sum of their scores is the highest possible.  A copy costs as much as the lowest
    score of one that has the needed words and is less than twice as long as the template, so chance matches and
    parts of copies do not pay.  ``places`` has the places of every word in the template, last first.
    """
    price = MATCH * needed - GAP * (2 * length - needed) - 1
    total, ended = 0, None  # of the copies so far; the last one as (start, stop, the one before)
    before = {}  # start of a copy: the one before it
    # By place of the last word in the template: score, raised by the gaps up to that word, and start of the copy.
    states = [(-1, -1)] * length
    for i, word in enumerate(text):
        best = (total, None)
        for place in places.get(word, ()):
            score, start = max(states[:place], default=(-1, -1))
            score -= GAP * i
            if start < 0 or score <= total:
                score, start = total, i
                before[i] = ended
            score += MATCH
            states[place] = max(states[place], (score + GAP * (i + 1), start))
            if score - price > best[0]:
                best = (score - price, start)
        if best[1] is not None:
            total, ended = best[0], (best[1], i + 1, before[best[1]])
    found = []
    while ended:
        found.append(ended[:2])
        ended = ended[2]
    return found[::-1]


def best_fits(found: list[tuple[str, float, list[int]]]) -> list[tuple[str, float, list[int]]]:
    """Licences (name, coverage, places of its words) without those whose words all belong to a better fit.

    More words are better than fewer, as one licence can be a part of another; of equally many, the higher coverage is.
    """
    kept, owners = [], {}
    for hit in sorted(found, key=lambda x: (-len(x[2]), -x[1])):
        own = set(hit[2])
        if not any(own <= other for other in owners.get(hit[2][0], ())):
            kept.append(hit)
            for i in own:
                owners.setdefault(i, []).append(own)
    return kept


class LicenseScanner:
    """Templates as words, each with the words of which a text that covers enough of it must hold one."""

    def __init__(self, templates: Mapping[str, str], coverage: float):
        self.coverage = coverage
        self.templates = {name: t.encode().translate(LOWER_ALPHANUMERIC).split() for name, t in templates.items()}
        # To cover the wanted share, a text may lack only so many of the template's words.  So of any set of
        # distinct words that stand for more places than that, one must occur; rare, long words come first.
        self.seeds: dict[str, set[bytes]] = {}
        for name, words in self.templates.items():
            spare, seeds = int((1 - coverage) * len(words) + 1e-9), set()
            for word, n in sorted(Counter(words).items(), key=lambda x: (-len(x[0]), x[0])):
                if spare < 0:
                    break
                seeds.add(word)
                spare -= n
            self.seeds[name] = seeds
        self.all_seeds = frozenset().union(*self.seeds.values())
        self.counts = {name: Counter(words) for name, words in self.templates.items()}
        self.places = {name: {w: [j for j in reversed(range(len(words))) if words[j] == w] for w in set(words)}
                       for name, words in self.templates.items()}

    def regions(self, at: list[int], length: int, end: int) -> Iterator[tuple[int, int]]:
        """Stretches of the text within reach of a seed word."""
        reach = length + length // 2 + 5
        start = stop = None
        for i in at:
            if stop is not None and i - reach > stop:
                yield start, stop
                start = None
            start = max(0, i - reach) if start is None else start
            stop = min(end, i + reach)
        if start is not None:
            yield start, stop

    def scan(self, text: bytes | None) -> list[tuple[str, float, int, int]]:
        """Every licence found: name, coverage, and its first and last word in the text."""
        words = text.translate(LOWER_ALPHANUMERIC).split() if text else []
        if self.all_seeds.isdisjoint(words):
            return []
        seen: dict[bytes, list[int]] = {}
        for i, word in enumerate(words):
            if word in self.all_seeds:
                seen.setdefault(word, []).append(i)
        found = []
        for name, template in self.templates.items():
            at = sorted(i for word in self.seeds[name] for i in seen.get(word, ()))
            needed = ceil(self.coverage * len(template) - 1e-9)
            for first, end in self.regions(at, len(template), len(words)):
                near = words[first:end]
                if (self.counts[name] & Counter(near)).total() < needed:
                    continue
                for start, stop in copies(near, self.places[name], len(template), needed):
                    matches = align(near[start:stop], template)
                    # Matches scattered over more than twice the template's length are chance.
                    if len(matches) >= needed and matches[-1][0] - matches[0][0] < 2 * len(template):
                        found.append((name, len(matches) / len(template), [first + start + i for i, _ in matches]))
        return sorted(((name, share, at[0], at[-1]) for name, share, at in best_fits(found)), key=lambda x: (x[2], x[0]))


def scan_licenses(docs: DataFrame, templates: Mapping[str, str] = LICENSES, coverage: float = 0.8) -> DataFrame:
    """The licences named or quoted in every document, with their coverage and place.

    Words are compared in lower case without punctuation.  Where several
    templates fit the same words, the best fit is reported.  ``best`` is the
    licence of highest coverage, the first in the text if several are equal.
    Null and empty texts have none.  One row per row of ``docs``; other columns
    are ignored.
    """

    @F.pandas_udf(FOUND)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = LicenseScanner(templates, coverage)
        for batch in batches:
            yield pd.Series([scanner.scan(text) for text in batch], dtype=object)

    best = F.expr("""reduce(licenses, cast(null as struct<license:string,coverage:double,first_word:long,last_word:long>),
                     (a, b) -> case when a is null or b.coverage > a.coverage then b else a end)""")
    return (docs.select("doc_id", scan(utf8("text")).alias("licenses")).withColumn("b", best)
            .select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), F.col("b.license").alias("best"),
                    F.col("b.coverage").alias("coverage"), "licenses"))
