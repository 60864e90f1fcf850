"""Differences between sources against a plain version over made-up documents."""

import random
import re
from collections import Counter, defaultdict
from functools import partial

import pyarrow as pa

from orderloom.llm import source_audit

DOCS = "doc_id long, text string, lang string, source string, value string, peer int"  # the last two clash with inner names


def plain_audit(docs, top):
    uses, seen = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in docs:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        uses[lang or "", source or ""].update(found)
        seen[lang or ""].update(set(found))
    rows = set()
    for lang, documents in seen.items():
        kept = [t for t, n in documents.items() if n >= 3]
        groups = {s: c for (k, s), c in uses.items() if k == lang}
        part = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[k] for k in kept) + len(kept)) for t in kept}
        shares, whole = {s: part(c) for s, c in groups.items()}, part(sum(groups.values(), Counter()))
        far = lambda p, q: (p - q) ** 2 // q
        for s, p in shares.items():
            pairs = [(-sum(far(p[t], q[t]) for t in kept), o.encode()) for o, q in shares.items() if o != s]
            terms = [(-far(p[t], whole[t]), t.encode()) for t in kept if groups[s][t] and p[t] > whole[t]]
            for name, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                rows |= {(lang, s, name, item.decode(), -v, i + 1) for i, (v, item) in enumerate(items)}
    return rows


def test_audit_equals_plain_arithmetic(spark):
    rng = random.Random(2)
    words = ["The", "the", "sea", "Über", "naïve", "x1y", "日本", "rare", "a", "b", "c", "d"]
    docs = [(i, " ".join(rng.choices(words[:rng.randint(1, 12)], k=rng.randint(0, 30))), rng.choice(["en", "de", None]),
             rng.choice(["s1", "s2", "s3", "s4", None]), "v", 1) for i in range(120)]
    docs += [(200, None, "en", "empty", "v", 1), (201, "", "fr", "only", "v", 1), (202, "", "fr", "other", "v", 1), (203, "é " * 30_000, "en", "long", "v", 1)]
    docs += [docs[5]] * 3
    rows = source_audit.audit_sources(spark.createDataFrame(docs, DOCS), top_terms=4).collect()
    assert len(rows) == len(set(rows)) and {tuple(r) for r in rows} == plain_audit(docs, 4)


def test_blocks_and_slices_add_up(spark, monkeypatch):
    rng = random.Random(4)
    docs = [(i, " ".join(f"{chr(97 + rng.randrange(20))}q" for _ in range(20)), "en", f"s{rng.randrange(9)}", "v", 1) for i in range(90)]
    monkeypatch.setattr(source_audit, "source_pairs", partial(source_audit.source_pairs, block_rows=15, slice_size=4))
    rows = source_audit.audit_sources(spark.createDataFrame(docs, DOCS)).where("part = 'pair'").collect()
    assert {tuple(r) for r in rows} == {r for r in plain_audit(docs, 0) if r[2] == "pair"}


def test_term_counts_are_passed_on_in_bounded_parts():
    texts = [f"{chr(97 + i)}{chr(97 + j)} x".encode() for i in range(9) for j in range(9)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 81, "source": ["s"] * 81, "text": texts})
    parts = list(source_audit.count_terms(iter([batch]), limit=10))
    assert len(parts) > 5 and sum(sum(p["n"].to_pylist()) for p in parts) == 162


def test_audit_of_an_empty_table(spark):
    assert source_audit.audit_sources(spark.createDataFrame([], DOCS)).count() == 0
