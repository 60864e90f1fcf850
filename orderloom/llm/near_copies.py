"""Near copies among documents by b-bit MinHash.

A text is the set of its shingles (runs of a few words).  Texts with the same
set are one node.  Of each node's minima the low two bits are packed into a
short signature, and bands of full minima give bucket keys.  Nodes that share a
bucket are compared by bit counts of their signatures, corrected for minima that
agree by chance; pairs that may reach the wanted similarity are then confirmed
on the full sets.

Large buckets are never expanded into all pairs.  First every node is compared
with one central node of its buckets, and nodes found connected need no further
comparison.  What is left, nodes across components in a shared bucket,
is compared at the end.  In large buckets, most nodes may merely share a
template.  Two sets that are near enough then have some of their rarer shingles
in common too, and such shingles name the pairs to compare.  Only sets made of
common shingles nearly alone are compared block against block, so no link
between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderloom.llm.components import connected_components
from orderloom.llm.texts import LOWER, WordHashes, utf8
from orderloom.session import discard, materialize

# 28 bands of 5 minima miss one pair in 70,000 at a similarity of exactly 0.8, and fewer above it.
BANDS, ROWS = 28, 5
MINIMA = BANDS * ROWS
LANES = -(-MINIMA // 64)
# Five standard deviations of the estimate at a similarity of 0.8.
MARGIN = 0.2
# Nodes of a bucket up to this size are compared in pairs, of larger ones in blocks.
SMALL, BLOCK = 32, 256
# Shingles of more nodes than this are common ones.
COMMON = 64
SKETCH = "n_shingles long, node long, low array<long>, high array<long>, keys array<long>"
FACTORS = np.random.default_rng(20).integers(1, 2**63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
STEP, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def spread(x: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * SPREAD
    return x ^ (x >> np.uint64(32))


def shingles(text: bytes | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Distinct hashes of ``size`` words in a row, sorted; a shorter text is one shingle, without words it has none."""
    found = text.translate(LOWER).split() if text else []
    if not found:
        return np.empty(0, np.uint64)
    word = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    size = min(size, len(word))
    n = len(word) - size + 1
    run = word[:n].copy()
    for i in range(1, size):
        run = run * STEP + word[i:i + n]
    return np.unique(spread(run))


def minima(hashes: np.ndarray, block: int = 2048) -> np.ndarray:
    """The smallest value of a set under each hash function."""
    least = np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(hashes), block):
        np.minimum(least, (hashes[i:i + block] * FACTORS[:, None]).min(1), out=least)
    return least


def sketch_text(text: bytes | None, size: int, hashes: WordHashes) -> tuple:
    """The values of ``SKETCH``: set size, set fingerprint, packed bit planes and bucket keys."""
    found = shingles(text, size, hashes)
    if not len(found):
        return 0, None, None, None, None
    least = minima(found)
    key = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, ROWS).T:
        key = spread(key * STEP + column)
    bits = np.zeros((2, LANES * 64), np.uint8)
    bits[0, :MINIMA], bits[1, :MINIMA] = least >> np.uint64(32) & np.uint64(1), least >> np.uint64(33) & np.uint64(1)
    low, high = np.packbits(bits, axis=1).view(np.int64)
    return len(found), set_node(found), low, high, key.view(np.int64)


def sketcher(size: int):
    """A function from a column of UTF-8 bytes to the struct ``SKETCH``."""

    @F.pandas_udf(SKETCH)
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            rows = pd.DataFrame([sketch_text(t, size, hashes) for t in batch], columns=["n_shingles", "node", "low", "high", "keys"],
                                dtype=object)
            yield rows.astype({"n_shingles": "int64", "node": "Int64"})

    return sketch


def set_maker(size: int):
    """A function from a column of UTF-8 bytes to the text's set of shingle hashes."""

    @F.pandas_udf("array<long>")
    def make(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for batch in batches:
            yield pd.Series([shingles(t, size, hashes).view(np.int64) for t in batch], dtype=object)

    return make


def set_node(found: np.ndarray) -> int | None:
    """A 64-bit fingerprint of a set; an empty one has none."""
    return int(np.uint64(xxhash.xxh64_intdigest(found.tobytes())).view(np.int64)) if len(found) else None


def fingerprint(size: int):
    """A function from a column of UTF-8 bytes to the fingerprint of each text's set."""

    @F.pandas_udf("long")
    def node(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for batch in batches:
            yield pd.Series([set_node(shingles(t, size, hashes)) for t in batch], dtype="Int64")

    return node


def estimated_similarity(a: str, b: str) -> Column:
    """Similarity from equal two-bit lanes; lanes of different minima agree in a quarter of cases."""
    differ = " + ".join(f"bit_count(({a}.low[{i}] ^ {b}.low[{i}]) | ({a}.high[{i}] ^ {b}.high[{i}]))" for i in range(LANES))
    return F.expr(f"((1 - ({differ}) / {MINIMA}D) - 0.25) / 0.75")


def plausible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose sizes and signatures allow the wanted similarity, with its estimate."""
    side = F.struct("n_shingles", "low", "high")
    both = (pairs.join(nodes.select(F.col("node").alias("a"), side.alias("x")), "a")
            .join(nodes.select(F.col("node").alias("b"), side.alias("y")), "b"))
    fits = F.expr(f"100 * least(x.n_shingles, y.n_shingles) >= {percent} * greatest(x.n_shingles, y.n_shingles)")
    return (both.where(fits).withColumn("estimate", estimated_similarity("x", "y"))
            .where(F.col("estimate") >= percent / 100 - MARGIN).select(*pairs.columns, "estimate"))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sets share at least ``percent`` of their union."""
    both = (pairs.select("a", "b").join(sets.select(F.col("node").alias("a"), F.col("members").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("members").alias("y")), "b")
            .withColumn("common", F.size(F.array_intersect("x", "y"))))
    return both.where(f"100 * common >= {percent} * (size(x) + size(y) - common)").select("a", "b")


def ordered(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def shared_buckets(sketches: DataFrame) -> DataFrame:
    """(key, node) of all buckets that hold two nodes or more."""
    entries = sketches.where("node is not null").select("node", F.explode("keys").alias("key"))
    shared = entries.groupBy("key").agg(F.min("node").alias("lo"), F.max("node").alias("hi")).where("lo < hi")
    return entries.join(shared.select("key"), "key").distinct()


def open_buckets(at: DataFrame) -> DataFrame:
    """Buckets over several components: their largest one, a central node of it and the nodes in all."""
    one = F.min(F.struct(F.xxhash64("node").alias("order"), "node"))
    parts = at.groupBy("key", "root").agg(F.count("*").alias("n"), one.alias("one"))
    most = F.struct("n", "root")
    return (parts.groupBy("key")
            .agg(F.count("*").alias("parts"), F.sum("n").alias("n"), F.max("n").alias("most"),
                 F.max_by("root", most).alias("main"), F.max_by("one.node", most).alias("centre"))
            .where("parts > 1"))


def block_links(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links from the outer nodes of a block to its inner nodes, one for each component they reach."""
    outer, inner = group[group["outer"]], group[~group["outer"]].reset_index(drop=True)
    if outer.empty or inner.empty:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    # As unsigned numbers: of a negative one, numpy would count the bits of its absolute value.
    low, high = np.stack(inner["low"]).view(np.uint64), np.stack(inner["high"]).view(np.uint64)
    sizes = inner["n_shingles"].to_numpy()
    roots = inner["root"].to_numpy()
    links = []
    for x in outer.itertuples(index=False):
        equal = 1 - np.bitwise_count((low ^ x.low.view(np.uint64)) | (high ^ x.high.view(np.uint64))).sum(1) / MINIMA
        fits = 100 * np.minimum(sizes, x.n_shingles) >= percent * np.maximum(sizes, x.n_shingles)
        near = np.flatnonzero(fits & ((equal - 0.25) / 0.75 >= percent / 100 - MARGIN) & (roots != x.root))
        if not len(near):
            continue
        members = np.concatenate(inner["members"].iloc[near].tolist())
        at = np.minimum(np.searchsorted(x.members, members), len(x.members) - 1)
        common = np.add.reduceat((x.members[at] == members).astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
        linked = near[100 * common >= percent * (sizes[near] + len(x.members) - common)]
        links += [(x.node, inner["node"][k]) for k in linked[np.unique(roots[linked], return_index=True)[1]]]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def rare_shingles(inside: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, root, size, shingle, holders, place, need) for every shingle that few nodes hold.

    ``place`` counts a node's shingles from the rarest on.  A node shares at
    least ``need`` of them with any near node of its size or larger, as common
    shingles alone can't make up what two near sets share.
    """
    uses = (inside.select("node", "root").distinct().join(sets, "node")
            .select("node", "root", F.size("members").alias("size"), F.explode("members").alias("shingle")))
    few = uses.groupBy("shingle").agg(F.count("*").alias("holders")).where(F.col("holders") <= COMMON)
    own = Window.partitionBy("node")
    held = F.count("*").over(own)
    shared = F.ceil(2 * percent * F.col("size") / (100 + percent))
    return (uses.join(few, "shingle").withColumn("place", F.row_number().over(own.orderBy("holders", "shingle")))
            .withColumns({"held": held, "need": shared - F.col("size") + held}))


def pairs_by_rare_shingles(rare: DataFrame, percent: int) -> DataFrame:
    """Pairs of a node and a larger one that share the rare shingles which they need to be near.

    Of the ``held`` rare ones, ``need`` are shared, so one is among any ``held - need + 1``.
    """
    rare = rare.where("holders > 1")
    seek = rare.where("need > 0 and place <= held - need + 1").select("shingle", "node", "root", "size")
    other = rare.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("node", "root", "size")))
    fits = f"root != other_root and other_size >= size and 100 * size >= {percent} * other_size"
    return seek.join(other, "shingle").where(fits).select(*ordered("node", "other_node"))


def pairs_in_small(at: DataFrame, buckets: DataFrame) -> DataFrame:
    """Pairs of what lies outside the largest component of small buckets with all their nodes."""
    outside = at.join(buckets.select("key", "main"), "key").where("root != main").select("key", "node", "root")
    other = at.select("key", F.col("node").alias("other"), F.col("root").alias("other_root"))
    return outside.join(other, "key").where("root != other_root").select(*ordered("node", "other"))


def links_in_blocks(inside: DataFrame, told: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare nodes outside the largest component of their buckets with the nodes inside, unless both are ``told`` apart by rare shingles.

    Both sides are cut into blocks, and every pair of blocks is a group of bounded size.
    """
    marked = inside.join(told.select("node", F.lit(True).alias("told")), "node", "left").withColumn("told", F.coalesce("told", F.lit(False)))
    # What is told apart meets the rest only (kind true), the rest meets all.
    roles = F.array(*(F.struct(F.lit(kind).alias("kind"), F.lit(outer).alias("outer")) for kind, outer in
                      ((False, False), (True, False), (False, True), (True, True))))
    fits = (lambda r: F.when(r["outer"], (F.col("root") != F.col("main")) & (r["kind"] == F.col("told"))).otherwise(~r["kind"] | ~F.col("told")))
    rows = marked.withColumn("role", F.explode(F.filter(roles, fits))).select("main", "node", "root", "role.*")
    blocks = rows.groupBy("main", "kind").agg(F.ceil(F.count_if(~F.col("outer")) / BLOCK).alias("inner_blocks"),
                                              F.ceil(F.count_if("outer") / BLOCK).alias("outer_blocks"))
    blocks = blocks.where("inner_blocks > 0 and outer_blocks > 0")
    own, every = (lambda n: F.array(F.pmod(F.xxhash64("node"), F.col(n)))), (lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    dealt = (rows.join(blocks, ["main", "kind"]).join(nodes.drop("text_hash"), "node").join(sets, "node")
             .withColumn("members", F.sort_array("members"))
             .withColumn("i", F.explode(F.when(F.col("outer"), every("inner_blocks")).otherwise(own("inner_blocks"))))
             .withColumn("o", F.explode(F.when(F.col("outer"), own("outer_blocks")).otherwise(every("outer_blocks")))))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return block_links(group, percent)

    return (dealt.select("main", "kind", "i", "o", "outer", "node", "root", "n_shingles", "low", "high", "members")
            .groupBy("main", "kind", "i", "o").applyInPandas(compare, "a long, b long").select(*ordered("a", "b")))


def remaining_links(at: DataFrame, buckets: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All links between nodes that share an open bucket but no component yet, one for each two components at least."""
    large, small = buckets.where(F.col("n") > SMALL), buckets.where(F.col("n") <= SMALL)
    inside = materialize(at.join(large.select("key", "main"), "key").select("main", "node", "root").distinct(), "inside")
    rare = materialize(rare_shingles(inside, sets, percent), "rare")
    pairs = pairs_in_small(at, small).union(pairs_by_rare_shingles(rare, percent)).distinct()
    told = rare.where("need > 0 and place = 1").select("node")
    return confirmed(plausible(pairs, nodes, percent), sets, percent).union(links_in_blocks(inside, told, nodes, sets, percent))


def links_to_centres(at: DataFrame, buckets: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare each node outside the largest component of a bucket with the likeliest central node of its buckets."""
    outside = at.join(buckets.select("key", "main", "centre"), "key").where("root != main")
    pairs = outside.select("node", F.col("centre").alias("other")).distinct().select(*ordered("node", "other"), "node")
    best = plausible(pairs, nodes, percent).groupBy("node").agg(F.max_by(F.struct("a", "b"), "estimate").alias("p"))
    return confirmed(best.select("p.*").distinct(), sets, percent)


def link_nodes(docs: DataFrame, sketches: DataFrame, size: int, percent: int) -> DataFrame:
    """(node, root) for every node linked with a smaller one, directly or through others."""
    entries = materialize(shared_buckets(sketches), "buckets")
    near = entries.select("node").distinct()
    nodes = materialize(sketches.join(near, "node").dropDuplicates(["node"])
                        .select("node", "text_hash", "n_shingles", "low", "high"), "signatures")
    texts = docs.select(F.xxhash64("text").alias("text_hash"), "text").dropDuplicates(["text_hash"])
    sets = materialize(texts.join(nodes.select("text_hash", "node"), "text_hash")
                       .select("node", set_maker(size)(utf8("text")).alias("members")), "sets")
    roots = edges = None
    for last in (False, True):
        if roots is None:
            at = entries.withColumn("root", F.col("node"))
        else:
            at = entries.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        buckets = materialize(open_buckets(at), "open")
        if last:
            links = remaining_links(at, buckets, nodes, sets, percent).union(edges)
        else:
            links = links_to_centres(at, buckets.where(F.col("n") > SMALL), nodes, sets, percent)
        edges = materialize(links, "links")
        roots = connected_components(edges)
        discard(buckets)
    discard(sets)
    return roots


def group_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The group of every document: documents linked by near-equal sets of shingles, directly or through others.

    Texts are lower-cased (A-Z) and split at ASCII white space; ``size`` words in
    a row are a shingle, and a shorter text is one shingle as a whole.  Two
    documents are linked if their sets share at least ``percent`` of their union.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the
    group), ``kept`` (whether the document has that id), ``node``, a fingerprint
    of the set, and ``root``, the same for all documents of the group.  A null text or one without words has no set and no
    links.  Repeated rows are copies of each other; other columns are ignored.
    """
    columns = [F.col("doc_id"), F.xxhash64("text").alias("text_hash"), sketcher(size)(utf8("text")).alias("s")]
    sketches = materialize(docs.select(*columns).select("doc_id", "text_hash", "s.*"), "sketches")
    roots = link_nodes(docs, sketches, size, percent)
    nodes = (sketches.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first"))
             .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    smallest = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = nodes.join(smallest, "root").select("node", "root", "component_id")
    return (sketches.select("doc_id", "n_shingles", "node").join(groups, "node", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
                    "node", "root"))
