"""Packing of tokenized documents into sequences of a fixed length.

Only lengths decide which documents share a sequence, and there are at most
``capacity`` of them.  So the fill plan is made from the count of pieces of each
length, a table of fixed size however large the corpus is: sequences of the
same make-up are planned once, with their number.  A sequence is filled
greedily, largest piece first; then its smallest piece gives way to two unpacked
pieces if those fill the widened gap more tightly.  Pieces are numbered within
their length, and the plan tells each number its sequence and place.
"""

from __future__ import annotations

import base64
import bisect
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.numbering import number_within
from orderloom.llm.texts import utf8
from orderloom.session import materialize

# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
# Unicode white space; the split's look-ahead fails on very long runs of it.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
PIECE = "piece int, start long, length int, ids_crc32 long"


class Encoder:
    """Token ids by a rank file's content; its special string takes the first free id."""

    def __init__(self, ranks: str):
        table = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
        special = {END_OF_TEXT: len(table)}
        self.texts = tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=table, special_tokens=special)
        self.spaces = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=table, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text.  Very long white space is encoded alone, without its last character if a word follows."""
        parts, at = [], 0
        for run in LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
            end = run.end()
            if end < len(text) and not text.startswith(END_OF_TEXT, end):
                end -= 1
            parts += [self.texts.encode_to_numpy(text[at:run.start()], allowed_special="all"),
                      self.spaces.encode_to_numpy(text[run.start():end])]
            at = end
        last = self.texts.encode_to_numpy(text[at:], allowed_special="all")
        return np.concatenate([*parts, last]) if parts else last


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """Start and length of each piece of ``n`` tokens: full pieces, after a shorter first one if need be."""
    first = n % capacity or min(n, capacity)
    return [(0, first), *((start, capacity) for start in range(first, n, capacity))]


def token_pieces(docs: DataFrame, ranks_path: str, capacity: int, separator: int) -> DataFrame:
    """Each document's tokens and the closing ``separator``, cut into pieces with a checksum of their ids."""
    with open(ranks_path, encoding="ascii") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([separator], np.uint32).tobytes()

    @F.pandas_udf(f"array<struct<{PIECE.replace(' ', ':')}>>".replace(",:", ","))
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(sent.value)
        for batch in batches:
            out = []
            for text in batch:
                ids = encoder.encode((text or b"").decode("utf-8", "replace"))
                data = ids.astype("<u4").tobytes() + end
                out.append([(k, start, n, zlib.crc32(data[4 * start:4 * (start + n)]))
                            for k, (start, n) in enumerate(cut(len(data) // 4, capacity))])
            yield pd.Series(out)

    return docs.select("doc_id", F.explode(pieces(utf8("text"))).alias("p")).select("doc_id", "p.*")


def fill_plan(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Make-ups of sequences, each a list of piece lengths and the number of sequences filled that way."""
    left, sizes, plan = dict(counts), sorted(counts), []

    def largest(limit: int, taken: Counter) -> int:
        """The largest length up to ``limit`` of which an unpacked piece is left; 0 if none is."""
        i = bisect.bisect_right(sizes, limit) - 1
        while i >= 0 and left[sizes[i]] <= taken[sizes[i]]:
            i -= 1
        return sizes[i] if i >= 0 else 0

    while sizes:
        taken: Counter = Counter()
        bin_, gap = [], capacity
        while size := largest(gap, taken):
            bin_.append(size)
            taken[size] += 1
            gap -= size
        if gap and len(bin_) > 1:
            small = bin_.pop()
            taken[small] -= 1
            best, pair = small, [small]
            for a in [s for s in sizes if s < small + gap and left[s] > taken[s]]:
                taken[a] += 1
                b = largest(min(a, small + gap - a), taken)
                taken[a] -= 1
                if b and a + b > best:
                    best, pair = a + b, [a, b]
            bin_ += pair
            taken.update(pair)
        times = min(left[s] // k for s, k in taken.items() if k)
        plan.append((bin_, times))
        for s, k in taken.items():
            left[s] -= k * times
        sizes = [s for s in sizes if left[s]]
    return plan


def plan_rows(plan: list[tuple[list[int], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """(length, first number, last number, first sequence, place, pieces in a sequence) for runs of pieces.

    Pieces of one length that share a sequence are numbered next to each other.
    """
    used: Counter = Counter()
    rows, sequence = [], 0
    for bin_, times in plan:
        place = 0
        for size, k in Counter(bin_).items():
            rows.append((size, used[size], used[size] + k * times - 1, sequence, place, k))
            used[size] += k * times
            place += k * size
        sequence += times
    return rows


def pack_documents(docs: DataFrame, ranks_path: str, capacity: int = 1024, separator: int = 2) -> DataFrame:
    """Place every document's tokens in as few sequences of ``capacity`` tokens as the plan can fill.

    Returns one row per piece; a null or empty text is a piece of the separator
    alone.  Repeated rows are packed once each; an empty table gives no rows;
    other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    pieces = materialize(token_pieces(docs, ranks_path, capacity, separator), "pieces")
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    plan = spark.createDataFrame(
        plan_rows(fill_plan(counts, capacity)) or [(0, 0, -1, 0, 0, 1)],
        "size int, low long, high long, first_sequence long, place long, together int")
    n = F.col("number") - F.col("low")
    # The plan has a few rows for each length, whatever the corpus holds.
    return (number_within(pieces, "length", ["doc_id", "piece", "ids_crc32"])
            .join(F.broadcast(plan), (F.col("length") == F.col("size")) & F.col("number").between(F.col("low"), F.col("high")))
            .select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
                    (F.col("first_sequence") + F.floor(n / F.col("together"))).alias("sequence_id"),
                    (F.col("place") + n % F.col("together") * F.col("length")).alias("offset")))
