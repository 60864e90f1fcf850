"""Token counts of whole texts under a word-level BPE vocabulary.

Texts are cut at white space, which no token of such a vocabulary spans, and
each distinct chunk of a batch is counted once.  The chunks' pre-tokens lie in
one ragged numpy array.  Every pass finds the lowest-rank pair of each
pre-token and merges its occurrences in all pre-tokens at the same time, until
no pair is left to merge; the symbols that survive are the tokens.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.texts import utf8

NO_RANK = np.iinfo(np.int64).max
# Pre-tokens from this many bytes on are merged alone.
LONG = 1000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in shown}
    for b in range(256):
        letters.setdefault(b, chr(256 + len(letters) - len(shown)))
    return [letters[b] for b in range(256)]


def every_second(starts: np.ndarray) -> np.ndarray:
    """Mark every second element of each run from its first on; ``starts`` tells where runs begin."""
    at = np.arange(len(starts))
    return (at - np.maximum.accumulate(np.where(starts, at, 0))) % 2 == 0


class MergeTable:
    """A BPE vocabulary as arrays: first symbols of bytes, and pair ranks and results by sorted pair keys."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model, ids = spec["model"], spec["model"]["vocab"]
        self.size = len(ids)
        end = model["end_of_word_suffix"] or ""
        letters = byte_letters()
        self.inner = np.array([ids[c] for c in letters], np.int64)
        self.last = np.array([ids[c + end] for c in letters], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        made = np.array([ids[a + b] for a, b in pairs], np.int64)
        # If each merge makes a symbol of its own, no merge opens a pair of lower rank,
        # and all occurrences of a pair can merge in one pass.
        self.all_at_once = len(np.unique(made)) == len(made)
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = keys[order], order.astype(np.int64), made[order]
        self.specials = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])

    def pre_tokens(self, chunk: str) -> list[bytes]:
        """The chunk in composed lower case, cut by the vocabulary's own pattern."""
        # Letter by letter, a capital sigma becomes the plain small one at a word's end too.
        text = unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower()
        return [t.encode("utf-8", "surrogatepass") for t in self.pattern.findall(text)]

    def ranks_and_results(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair, ``NO_RANK`` if it never merges, and the symbol that it makes."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK), self.made[at]

    def count_long(self, token: bytes) -> int:
        """As ``count_symbols``, for one long pre-token: after each merge only the pairs beside it are looked up.

        Symbols stay in place and know their neighbours; the places of each
        pair wait under its rank.
        """
        raw = np.frombuffer(token, np.uint8)
        n = left = len(raw)
        symbols = self.inner[raw]
        symbols[-1] = self.last[raw[-1]]
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        rank, made = np.full(n, NO_RANK), np.zeros(n, np.int64)
        waiting: dict[int, list[np.ndarray]] = {}
        ranks: list[int] = []

        def look_up(at: np.ndarray) -> None:
            rank[at] = NO_RANK
            at = at[after[at] < n]
            rank[at], made[at] = self.ranks_and_results(symbols[at], symbols[after[at]])
            at = at[rank[at] != NO_RANK]
            at = at[np.argsort(rank[at], kind="stable")]
            found, starts = np.unique(rank[at], return_index=True)
            for r, places in zip(found.tolist(), np.split(at, starts[1:]), strict=False):
                if r not in waiting:
                    waiting[r] = []
                    heapq.heappush(ranks, r)
                waiting[r].append(places)

        look_up(np.arange(n))
        while ranks:
            lowest = heapq.heappop(ranks)
            hit = np.unique(np.concatenate(waiting.pop(lowest)))
            hit = hit[rank[hit] == lowest]
            if not len(hit):
                continue
            hit = hit[every_second(np.append(True, after[hit][:-1] != hit[1:]))]
            gone = after[hit]
            symbols[hit], rank[gone], after[hit] = made[hit], NO_RANK, after[gone]
            followed = hit[after[hit] < n]
            before[after[followed]] = followed
            look_up(np.unique(np.concatenate([hit, before[hit][before[hit] >= 0]])))
            left -= len(hit)
        return left

    def count_symbols(self, tokens: list[bytes]) -> np.ndarray:
        """Symbols left of each non-empty pre-token when no pair can merge any more."""
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        raw = np.frombuffer(b"".join(tokens), np.uint8)
        symbols = self.inner[raw]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[raw[ends]]
        owner = np.repeat(np.arange(len(tokens)), sizes)
        result = sizes.copy()
        while len(symbols):
            key = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.where((self.keys[at] == key) & (owner[:-1] == owner[1:]), self.ranks[at], NO_RANK)
            rank = np.append(rank, NO_RANK)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.minimum.reduceat(rank, starts)
            lengths = np.diff(np.append(starts, len(symbols)))
            open_ = np.repeat(lowest != NO_RANK, lengths)
            hit = np.flatnonzero((rank == np.repeat(lowest, lengths)) & open_)
            if self.all_at_once:
                # In a run of overlapping pairs every second one merges, from the left.
                hit = hit[every_second(np.append(True, np.diff(hit) != 1)[:len(hit)])]
            else:
                hit = hit[np.append(True, owner[hit][1:] != owner[hit][:-1])] if len(hit) else hit
            symbols[hit] = self.made[at[hit]]
            np.subtract.at(result, owner[hit], 1)
            open_[hit + 1] = False
            symbols, owner = symbols[open_], owner[open_]
        return result


class TokenCounter:
    """Counts tokens of texts; counts of chunks are remembered up to ``limit`` chunks."""

    def __init__(self, vocabulary: str, limit: int = 500_000):
        self.table = MergeTable(vocabulary)
        self.known: dict[bytes, int] = {}
        self.limit = limit

    def learn(self, chunks: list[bytes]) -> None:
        """Count the tokens of distinct new chunks and remember them."""
        counts = np.zeros(len(chunks), np.int64)
        tokens, owners = [], []
        for i, chunk in enumerate(chunks):
            text = chunk.decode("utf-8", "replace")
            parts = self.table.specials.split(text) if "<" in text else [text]
            counts[i] = len(parts) - 1
            for part in parts:
                found = self.table.pre_tokens(part)
                if len(part) >= LONG // 4 and self.table.all_at_once:
                    counts[i] += sum(self.table.count_long(t) for t in found if len(t) >= LONG)
                    found = [t for t in found if len(t) < LONG]
                tokens += found
                owners += [i] * len(found)
        if tokens:
            np.add.at(counts, np.array(owners), self.table.count_symbols(tokens))
        self.known.update(zip(chunks, counts.tolist(), strict=True))

    def count(self, texts: list[bytes | None]) -> list[int]:
        """Tokens of each text; null and empty texts have none."""
        out: list[int] = []
        start = 0
        while start < len(texts):
            stop, size = start, 0
            while stop < len(texts) and (size < 8_000_000 or stop == start):
                size += len(texts[stop] or b"")
                stop += 1
            split = [t.split() if t else [] for t in texts[start:stop]]
            if len(self.known) > self.limit:
                self.known.clear()
            new = set().union(*split).difference(self.known)
            if new:
                self.learn(list(new))
            out += [sum(map(self.known.__getitem__, s)) for s in split]
            start = stop
        return out


def token_counter(spark, vocabulary_path: str):
    """A function from a text column to its token counts, for the vocabulary file at ``vocabulary_path``.

    The file is a byte-level BPE with word ends in the ``tokenizers`` library's
    format; it has a fixed size and is sent to the executors once.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        sent = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = TokenCounter(sent.value)
        for batch in batches:
            yield pd.Series(counter.count(batch.tolist()), dtype="int64")

    def apply(text: str | Column) -> Column:
        return count(utf8(text))

    return apply


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document, and whether the tokens exceed ``limit``.

    Null and empty texts count 0 bytes and 0 tokens; repeated rows each keep
    their row; other columns of ``docs`` are ignored.
    """
    n = token_counter(docs.sparkSession, vocabulary_path)
    return docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n("text").alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
