"""Language of whole texts by a small convolutional network over bytes.

Texts are cut into windows of a fixed length.  Filters of several widths slide
over each window's bytes, every filter keeps its maximum, and a softmax layer
turns the maxima into language probabilities; a text takes the mean over all
of its windows, weighted by the bytes they hold.  A filter is a table of weights per place and byte value, so a
convolution is a sum of table rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.texts import LOWER, training_sample, utf8

UNKNOWN = "und"
WIDTHS = (2, 3, 4)
LETTER = regex.compile(r"\p{L}")
ASCII_LETTER = re.compile(rb"[A-Za-z]")


def has_letter(text: bytes | None) -> bool:
    if not text:
        return False
    return bool(ASCII_LETTER.search(text) or LETTER.search(text.decode("utf-8", "replace")))


def windows_of(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in rows of ``length``, zero-padded at each text's end, and each row's text number."""
    rows = np.array([max(1, -(-len(t) // length)) for t in texts])
    data = b"".join(t.translate(LOWER).ljust(n * length, b"\0") for t, n in zip(texts, rows.tolist(), strict=True))
    return np.frombuffer(data, np.uint8).reshape(-1, length), np.repeat(np.arange(len(texts)), rows)


class ByteNetwork:
    """Filter tables (4 places, 256 bytes, filters), filter biases, output weights and the languages."""

    def __init__(self, languages: list[str], filters: int = 16, length: int = 256, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages, self.length = languages, length
        n = filters * len(WIDTHS)
        self.used = np.zeros((max(WIDTHS), 1, n), np.float32)  # places that lie inside each filter's width
        for i, width in enumerate(WIDTHS):
            self.used[:width, 0, i * filters:(i + 1) * filters] = 1
        self.table = rng.normal(0, 0.3, (max(WIDTHS), 256, n)).astype(np.float32) * self.used
        self.out = rng.normal(0, 0.1, (n, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Filter sums over places 0 and 1, and over places 2 and 3, by the two bytes that stand there."""
        a, b, c, d = self.table
        shape = (65536, a.shape[1])
        return (a[:, None] + b[None]).reshape(shape), (c[:, None] + d[None]).reshape(shape)

    def probabilities(self, windows: np.ndarray, tables=None, block: int = 8) -> np.ndarray:
        """Language probabilities of each window."""
        front, rear = tables or self.pair_tables()
        peaks = np.empty((len(windows), self.out.shape[0]), np.float32)
        for i in range(0, len(windows), block):  # blocks that stay in the processor's cache
            part = windows[i:i + block].astype(np.int32)
            pair = part[:, :-1] * 256 + part[:, 1:]
            sums = front.take(pair[:, :-2], axis=0)
            sums += rear.take(pair[:, 2:], axis=0)
            peaks[i:i + block] = sums.max(1)
        return self.softmax(np.maximum(peaks, 0) @ self.out + self.bias)

    @staticmethod
    def softmax(scores: np.ndarray) -> np.ndarray:
        e = np.exp(scores - scores.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 6, batch: int = 64, rate: float = 0.01,
            seed: int = 7) -> ByteNetwork:
        """Gradient descent with adaptive steps; only each filter's best place passes a gradient back."""
        rng = np.random.default_rng(seed)
        params = [self.table, self.out, self.bias]
        speeds = [np.zeros_like(p) for p in params]
        sizes = [np.full_like(p, 1e-6) for p in params]
        places, filters = np.arange(len(self.table)), np.arange(self.out.shape[0])
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for i in range(0, len(order), batch):
                rows = order[i:i + batch]
                x = windows[rows]
                n = x.shape[1] - len(places) + 1
                sums = sum(self.table[p][x[:, p:p + n]] for p in places)
                best = sums.argmax(1)
                peak = np.take_along_axis(sums, best[:, None], 1)[:, 0]
                active = np.maximum(peak, 0)
                error = self.softmax(active @ self.out + self.bias)
                error[np.arange(len(rows)), labels[rows]] -= 1
                error /= len(rows)
                back = error @ self.out.T * (peak > 0)
                slope = np.zeros_like(self.table)
                for p in places:
                    byte = np.take_along_axis(x, best + p, 1)
                    np.add.at(slope[p], (byte, filters[None]), back)
                slopes = [slope * self.used, active.T @ error, error.sum(0)]
                for p, g, m, v in zip(params, slopes, speeds, sizes, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    p -= rate * m / (np.sqrt(v) + 1e-5)
        return self

    def identify(self, texts: list[bytes | None], tables=None, block_bytes: int = 4_000_000) -> list[tuple[str, float]]:
        """Language and its probability for each text; texts without a letter are unknown, with score 0."""
        out = [(UNKNOWN, 0.0)] * len(texts)
        read = [i for i, t in enumerate(texts) if has_letter(t)] if self.languages else []
        tables = tables or self.pair_tables()
        while read:
            size, n = 0, 0
            while n < len(read) and (size < block_bytes or n == 0):
                size += len(texts[read[n]])
                n += 1
            now, read = read[:n], read[n:]
            windows, owner = windows_of([texts[i] for i in now], self.length)
            filled = np.count_nonzero(windows, axis=1)
            share = self.probabilities(windows, tables) * filled[:, None]
            starts = np.searchsorted(owner, np.arange(n))
            mean = np.add.reduceat(share, starts) / np.bincount(owner, filled, n)[:, None]
            for i, k, p in zip(now, mean.argmax(1), mean.max(1), strict=True):
                out[i] = (self.languages[k], min(float(p), 1.0))
        return out


def train_network(docs: DataFrame, per_language: int = 500, max_chars: int = 20_000, total: int = 10_000) -> ByteNetwork:
    """Learn from at most ``per_language`` texts of each labelled language, and about ``total`` texts in all.

    Of a longer text only ``max_chars`` characters teach.  With very many
    languages each has at least ten texts.  Rows without a language teach
    nothing, nor do texts without a letter; a language that has no others is
    never predicted.
    """
    known = docs.where("lang is not null").select(F.substring("text", 1, max_chars).alias("text"), "lang")
    languages = known.agg(F.count_distinct("lang")).first()[0]
    each = min(per_language, max(10, total // max(1, languages)))
    rows = training_sample(known, "lang", each, max_chars).select(utf8("text").alias("text"), "lang").collect()
    rows = [r for r in rows if has_letter(r[0])]
    network = ByteNetwork(sorted({r[1] for r in rows}))
    if not rows:
        return network
    windows, owner = windows_of([bytes(r[0]) for r in rows], network.length)
    # The last window of a text can be nearly empty; it teaches only where it is the text's only one.
    full = (windows != 0).mean(1) > 0.5
    full[np.searchsorted(owner, np.arange(len(rows)))] = True
    number = {language: i for i, language in enumerate(network.languages)}
    labels = np.array([number[r[1]] for r in rows])[owner]
    return network.fit(windows[full], labels[full])


def language_identifier(network: ByteNetwork):
    """A function from a column of UTF-8 bytes to a struct of ``lang_pred`` and ``score``."""

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tables = network.pair_tables()
        for batch in batches:
            yield pd.DataFrame(network.identify(batch.tolist(), tables), columns=["lang_pred", "score"])

    return identify


def held_out(folds: int = 5):
    """Whether a document stays out of training: one fold by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predicted language and score of every document, learned from the documents that are not held out.

    Null texts and texts without a letter are ``und`` with score 0.  One row
    per row of ``docs``, repeated rows included; other columns are ignored.
    """
    identify = language_identifier(train_network(docs.where(~held_out())))
    return (docs.select("doc_id", held_out().alias("held_out"), identify(utf8("text")).alias("p"))
            .select("doc_id", "held_out", "p.*"))
