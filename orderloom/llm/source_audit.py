"""How the sources of each language differ in their use of words.

A source's term counts, each raised by one so that no term has none, are
compared with those of the whole language (which terms stand out?) and of every
other source (which sources differ most?).

For pairs of sources, the counts lie in an index from terms to sources.  Each
source passes its own terms through the index and adds what they give to one
dense row with a sum for every other source, so no pair of entries is written
out.  The row starts from what the two sources would give without a common
term; the index then corrects the terms that they share.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderloom.llm.texts import utf8
from orderloom.session import materialize

# A-Z become a-z; all other ASCII characters but letters become spaces.
LOWER_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 97 <= c <= 122 else 32 for c in range(256))
SCALE = 1_000_000_000
GROUP = ["lang", "source"]


def count_terms(batches: Iterator[pa.RecordBatch], limit: int = 400_000) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, summed over up to ``limit`` terms.

    Every language and source also gives a row without a term.
    """
    uses: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), (total, within) in uses.items():
            n = len(total) + 1
            columns = [pa.repeat(lang, n), pa.repeat(source, n), pa.array([None, *total], pa.binary()),
                       pa.array([0, *total.values()], pa.int64()), pa.array([0, *map(within.__getitem__, total)], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*GROUP, "term", "n", "docs"])
        uses.clear()

    held = 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in (*GROUP, "text")), strict=True):
            total, within = uses.setdefault((lang, source), (Counter(), Counter()))
            found, before = text.translate(LOWER_LETTERS).split(), len(total)
            total.update(found)
            within.update(set(found))
            held += len(total) - before
            if held > limit:
                yield from flush()
                held = 0
    yield from flush()


def share(n: str | Column, total: str, terms: str) -> Column:
    """1 + floor(SCALE * (n + 1) / (total + terms)), in exact arithmetic."""
    scaled = ((F.col(n) if isinstance(n, str) else n) + 1).cast("decimal(20,0)") * F.lit(SCALE)
    return F.call_function("div", scaled, F.greatest(F.col(total) + F.col(terms), F.lit(1)).cast("decimal(20,0)")) + 1


def divergence(p, q):
    """floor((p - q)^2 / q) of whole numbers."""
    return (p - q) * (p - q) // q


def divergence_rows(block: pd.DataFrame, first: int, last: int) -> pd.DataFrame:
    """Sums over the terms of a block for the sources numbered ``first`` to ``last`` against every other one.

    ``block`` has one row (peer, p) for each source, with the share of a term
    that it lacks, and one row (term, peer, p) for each term of each source.
    """
    lacking = block["term"].isna()
    peers = block[lacking].sort_values("peer")
    number, zero = peers["peer"].to_numpy(), peers["p"].to_numpy()
    uses = block[~lacking]
    term, names = pd.factorize(uses["term"])
    order = np.argsort(term, kind="stable")
    term, p = term[order], uses["p"].to_numpy()[order]
    peer = np.searchsorted(number, uses["peer"].to_numpy()[order])
    starts = np.searchsorted(term, np.arange(len(names) + 1))
    held = np.bincount(peer, minlength=len(number))
    # Few different shares occur at each source, as they only depend on the term's count.
    kinds = pd.DataFrame({"peer": peer, "p": p}).value_counts(sort=False)
    kind_peer, kind_p, kind_n = (kinds.index.get_level_values(0).to_numpy(), kinds.index.get_level_values(1).to_numpy(), kinds.to_numpy())
    out = []
    for own in np.flatnonzero((number >= first) & (number <= last)):
        mine = np.flatnonzero(peer == own)
        row = (len(names) - len(mine) - held) * divergence(zero[own], zero)
        for value, n in zip(*np.unique(p[mine], return_counts=True), strict=True):
            row += n * divergence(value, zero)
        np.add.at(row, kind_peer, kind_n * divergence(zero[own], kind_p))
        # All uses of the own terms, from the index.
        spans = starts[term[mine] + 1] - starts[term[mine]]
        at = np.arange(spans.sum()) + np.repeat(starts[term[mine]] - np.cumsum(spans) + spans, spans)
        value, other, theirs = np.repeat(p[mine], spans), peer[at], p[at]
        np.add.at(row, other, divergence(value, theirs) - divergence(value, zero[other])
                  - divergence(zero[own], theirs) + divergence(zero[own], zero[other]))
        out.append(pd.DataFrame({"own": number[own], "peer": number, "value": row})[number != number[own]])
    return pd.concat(out) if out else pd.DataFrame({"own": [], "peer": [], "value": []}, dtype="int64")


def source_pairs(uses: DataFrame, groups: DataFrame, block_rows: int = 200_000, slice_size: int = 256) -> DataFrame:
    """(lang, source, item, value) for all pairs of sources of a language.

    Terms are dealt into blocks of about ``block_rows`` entries, and the sources
    of a language into slices, so that no task holds a whole language.
    """
    blocks = F.ceil(F.greatest("entries", F.lit(1)) / block_rows)
    numbered = groups.withColumn("peer", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
    sizes = numbered.groupBy("lang").agg(F.sum("held").alias("entries"), F.count("*").alias("n"))
    numbered = numbered.join(sizes.select("lang", blocks.alias("blocks"), F.ceil(F.col("n") / slice_size).alias("slices")), "lang")
    numbered = materialize(numbered.select(*GROUP, "peer", "blocks", "slices", "zero"), "sources")
    slices = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
    entries = uses.join(numbered, GROUP).select("lang", F.pmod(F.xxhash64("term"), "blocks").alias("block"), "slices", "term", "peer", "p")
    every = (numbered.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
             .select("lang", "block", "slices", F.lit(None).cast("binary").alias("term"), "peer", F.col("zero").alias("p")))

    def add_up(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        rows = divergence_rows(block, key[2] * slice_size, (key[2] + 1) * slice_size - 1)
        return rows.assign(lang=key[0])

    sums = (entries.union(every).select("lang", "block", slices, "term", "peer", "p").groupBy("lang", "block", "slice")
            .applyInPandas(add_up, "own long, peer long, value long, lang string")
            .groupBy("lang", "own", "peer").agg(F.sum("value").alias("value")))
    own, peer = (numbered.select("lang", F.col("source").alias(name), F.col("peer").alias(key)) for name, key in
                 (("source", "own"), ("item", "peer")))
    return sums.join(own, ["lang", "own"]).join(peer, ["lang", "peer"]).select(*GROUP, "item", "value")


def audit_sources(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Rank, for every source of a language, the other sources by how much they differ, and the terms that stand out.

    Terms are runs of ASCII letters, lower-cased, and of characters beyond
    ASCII; those in fewer than ``min_docs`` documents of a language don't count.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  In
    part ``pair`` every other source is an item; in part ``term`` the first
    ``top_terms`` terms that the source uses more than its language does.
    Equal values are ranked by item.

    Null languages, sources and texts count as empty ones.  Sources without any
    term are compared too.  Repeated rows count as documents of their own; an
    empty table gives no rows; texts may have any length, and other columns are
    ignored.
    """
    text = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in GROUP),
                       F.coalesce(utf8("text"), F.lit(b"")).alias("text"))
    counted = (text.mapInArrow(count_terms, "lang string, source string, term binary, n long, docs long")
               .groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    alike = Window.partitionBy("lang", "term")
    counts = materialize(counted.withColumns({
        "lang_n": F.sum("n").over(alike), "lang_docs": F.sum("docs").over(alike),
        "first": F.col("source") == F.min("source").over(alike)}).where(F.col("term").isNull() | (F.col("lang_docs") >= min_docs)), "terms")
    used = F.col("term").isNotNull()
    groups = counts.groupBy(*GROUP).agg(F.sum("n").alias("total"), F.count_if(used).alias("held"),
                                        F.count_if(used & F.col("first")).alias("new"))
    whole = Window.partitionBy("lang")
    groups = groups.withColumns({"terms": F.sum("new").over(whole), "lang_total": F.sum("total").over(whole)})
    groups = materialize(groups.withColumn("zero", share(F.lit(0), "total", "terms")), "groups")
    uses = counts.where(used).join(groups.select(*GROUP, "total", "terms", "lang_total"), GROUP)
    uses = uses.select(*GROUP, "term", share("n", "total", "terms").alias("p"), share("lang_n", "lang_total", "terms").alias("q"))
    terms = uses.where("p > q").select(*GROUP, F.col("term").cast("string").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
    by_value = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    pairs, terms = (rows.select(*GROUP, F.lit(part).alias("part"), "item", "value", F.row_number().over(by_value).alias("rank"))
                    for part, rows in (("pair", source_pairs(uses, groups)), ("term", terms)))
    return pairs.union(terms.where(F.col("rank") <= top_terms))
