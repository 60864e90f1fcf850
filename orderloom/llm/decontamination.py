"""Benchmark passages inside training documents, found through suffix arrays of the documents.

Each batch of documents is a shard.  Its words become numbers, and the suffix
array of all places where a benchmark passage could begin is built with numpy.
The benchmark's suffixes are then looked up by binary search, all at once, which
gives every verbatim occurrence and its place.  A window is ``size`` consecutive
words of an item; an item of fewer words is one window.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.texts import LOWER_ALPHANUMERIC, utf8
from orderloom.session import materialize

FOUND = "n_words long, spans array<long>, longest long, longest_at long, items array<string>"


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and all characters beyond ASCII."""
    return text.translate(LOWER_ALPHANUMERIC).split() if text else []


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of every range, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


class Benchmark:
    """Items as word numbers from 1, with the distinct windows of each length and their places in the items."""

    def __init__(self, items: list[tuple[str, bytes]], size: int):
        self.words: dict[bytes, int] = {}
        self.items = [item for item, _ in items]
        self.item_starts = np.zeros(len(items), np.int64)
        places: dict[tuple[int, ...], list[int]] = {}
        end = 0
        for n, (_, text) in enumerate(items):
            codes = [self.words.setdefault(w, len(self.words) + 1) for w in plain_words(text)]
            self.item_starts[n] = end
            k = min(size, len(codes))
            for i in range(len(codes) - k + 1 if k else 0):
                places.setdefault(tuple(codes[i:i + k]), []).append(end + i)
            end += len(codes) + 1
        by_length: dict[int, list[tuple[int, ...]]] = {}
        for window in places:
            by_length.setdefault(len(window), []).append(window)
        self.windows = {k: (np.array(found, np.int64), np.array([len(places[w]) for w in found]),
                            np.array([at for w in found for at in places[w]])) for k, found in by_length.items()}
        self.shortest = min(by_length, default=0)


def candidate_places(codes: np.ndarray, least: int) -> np.ndarray:
    """Places followed by at least ``least`` known words (codes over 0), themselves included."""
    known = np.append(codes > 0, False)
    stops = np.flatnonzero(~known)
    places = np.flatnonzero(known)
    return places[stops[np.searchsorted(stops, places)] - places >= least]


def suffix_array(codes: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """``places`` in the order of the first ``depth`` words from there on, sorted by doubling prefixes."""
    rank = codes.copy()
    reach = 1
    while reach < depth:
        ahead = np.zeros_like(rank)
        ahead[:-reach] = rank[reach:]
        _, rank = np.unique(rank * (int(rank.max()) + 1) + ahead, return_inverse=True)
        rank += 1
        reach *= 2
    return places[np.argsort(rank[places], kind="stable")]


def bounds(codes: np.ndarray, order: np.ndarray, windows: np.ndarray, upper: bool) -> np.ndarray:
    """For each window, the first suffix not below it; with ``upper`` the first one above it."""
    low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(order))
    steps = np.arange(windows.shape[1])
    rows = np.arange(len(windows))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        found = codes[order[np.minimum(middle, len(order) - 1)][:, None] + steps]
        differs = found != windows
        at = differs.argmax(1)
        below = found[rows, at] < windows[rows, at]
        if upper:
            below |= ~differs.any(1)
        low = np.where(open_ & below, middle + 1, low)
        high = np.where(open_ & ~below, middle, high)
    return low


def occurrences(near: np.ndarray, order: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place in ``near`` where a window lies, and the window's number."""
    low, high = bounds(near, order, windows, False), bounds(near, order, windows, True)
    return order[ranges(low, high - low)], np.repeat(np.arange(len(windows)), high - low)


def search(texts: list[bytes | None], benchmark: Benchmark) -> list[tuple]:
    """The values of ``FOUND`` for each text of one shard."""
    get = benchmark.words.get
    split = [plain_words(t) for t in texts]
    sizes = np.array([len(s) + 1 for s in split])
    starts = np.cumsum(sizes) - sizes
    codes = np.zeros(int(sizes.sum()), np.int64)  # a 0 parts the texts
    for start, found in zip(starts.tolist(), split, strict=True):
        codes[start:start + len(found)] = np.fromiter(map(get, found, repeat(0)), np.int64, len(found))
    result = [(len(s), [], 0, None, []) for s in split]
    places = candidate_places(codes, benchmark.shortest) if benchmark.windows else []
    if not len(places):
        return result
    # Only stretches where a window can lie are sorted, each closed by a 0.
    keep = np.zeros(len(codes), bool)
    keep[places[:, None] + np.arange(benchmark.shortest + 1)] = True
    source, depth = np.flatnonzero(keep), max(benchmark.windows)
    near = np.append(codes[source], np.zeros(depth, np.int64))
    order = suffix_array(near, np.searchsorted(source, places), depth)
    edges = np.zeros(len(codes) + 1, np.int64)
    matches = []
    for k, (windows, repeats, at_benchmark) in benchmark.windows.items():
        at, window = occurrences(near, order, windows)
        at = source[at]
        np.add.at(edges, at, 1)
        np.add.at(edges, at + k, -1)
        # One row for each occurrence and each place of its window in the benchmark.
        n = repeats[window]
        item_at = at_benchmark[ranges((np.cumsum(repeats) - repeats)[window], n)]
        matches.append((np.repeat(at, n), item_at, np.full(len(item_at), k)))
    at, item_at, k = (np.concatenate(x) for x in zip(*matches, strict=True))
    if not len(at):
        return result
    # Windows one step apart on both sides belong to one longer match.
    by_match = np.lexsort((at, item_at - at, k))
    at, item_at, k = at[by_match], item_at[by_match], k[by_match]
    new = np.append(True, (np.diff(at) != 1) | (np.diff(item_at) != 1) | (np.diff(k) != 0))
    first = np.flatnonzero(new)
    length = np.diff(np.append(first, len(at))) + k[first] - 1
    doc = np.searchsorted(starts, at[first], side="right") - 1
    item = np.searchsorted(benchmark.item_starts, item_at[first], side="right") - 1
    edge = np.flatnonzero(np.diff(np.append(0, np.cumsum(edges) > 0)))  # begin, end, begin, end, ...
    edge_doc = np.searchsorted(starts, edge - np.arange(len(edge)) % 2, side="right") - 1
    best = np.lexsort((at[first], -length, doc))
    docs, where, counts = np.unique(doc[best], return_index=True, return_counts=True)
    for d, i, n in zip(docs.tolist(), where.tolist(), counts.tolist(), strict=True):
        spans = edge[np.searchsorted(edge_doc, d):np.searchsorted(edge_doc, d, side="right")] - starts[d]
        names = sorted({benchmark.items[x] for x in np.unique(item[best[i:i + n]])})
        result[d] = (len(split[d]), spans.tolist(), int(length[best[i]]), int(at[first[best[i]]] - starts[d]), names)
    return result


def merge_found(a: tuple, b: tuple) -> tuple:
    """Join what two parts of the benchmark found in one text."""
    spans: list[int] = []
    for start, stop in sorted([*zip(a[1][::2], a[1][1::2], strict=True), *zip(b[1][::2], b[1][1::2], strict=True)]):
        if spans and start <= spans[-1]:
            spans[-1] = max(spans[-1], stop)
        else:
            spans += [start, stop]
    return (a[0], spans, *max(a[2:4], b[2:4], key=lambda x: x[0]), sorted({*a[4], *b[4]}))


def finder(spark, items: list[tuple[str, bytes]], size: int, shard_bytes: int):
    """A function from UTF-8 bytes and the struct ``FOUND`` of earlier items to that struct with these items added."""
    sent = spark.sparkContext.broadcast(Benchmark(items, size))

    @F.pandas_udf(FOUND)
    def find(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in FOUND.split(", ")]
        for texts, earlier in batches:
            shard = texts.map(lambda t: len(t or b"")).cumsum() // shard_bytes
            rows = [row for _, part in texts.groupby(shard, sort=False) for row in search(part.tolist(), sent.value)]
            if earlier["n_words"].notna().any():
                rows = [merge_found(row, tuple(old)) for row, old in zip(rows, earlier.itertuples(index=False), strict=True)]
            yield pd.DataFrame(rows, columns=names)

    return find


def benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, bytes]]]:
    """The items in blocks of about ``block_bytes`` bytes; null ids read as empty text."""
    block: list[tuple[str, bytes]] = []
    size = 0
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), utf8("text")).where("text is not null")
    for item, text in rows.toLocalIterator():
        if block and size + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item, bytes(text)))
        size += len(text)
    yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, out: str, size: int = 10, block_bytes: int = 4_000_000,
                  shard_bytes: int = 8_000_000) -> DataFrame:
    """Add the struct column ``out``: what each document shares with the benchmark.

    ``n_words``; ``spans``, begin and end of each stretch of words inside shared
    windows; ``longest`` and ``longest_at``, the longest verbatim match and its
    first word; ``items``, the ids of the items.  A null text has no words, an
    item without words no windows; repeated rows are searched like any other.
    A benchmark over ``block_bytes`` is searched block by block, each pass
    written out, so that no executor holds more than one block.
    """
    spark = docs.sparkSession
    result = docs.withColumn(out, F.lit(None).cast(f"struct<{FOUND}>"))
    for n, items in enumerate(benchmark_blocks(benchmark, block_bytes)):
        if n:
            result = materialize(result, "passages")
        result = result.withColumn(out, finder(spark, items, size, shard_bytes)(utf8("text"), F.col(out)))
    return result


def hit_words(found: str) -> Column:
    """Words inside shared windows: the total length of the spans."""
    return F.coalesce(F.expr(f"aggregate({found}.spans, 0L, (sum, edge) -> edge - sum)"), F.lit(0))


def audit_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words, words shared with the benchmark, and a digest of the items involved, for every document."""
    found = find_passages(docs.select("doc_id", "text"), benchmark, "found")
    return found.select(
        "doc_id", "found.n_words", hit_words("found").alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("found.items")), 256).alias("items_sha256"),
        (F.size("found.items") > 0).alias("contaminated"), "found.longest", "found.longest_at")
