"""Main text of web pages by a recurrent labeller of blocks.

A bidirectional LSTM reads a page's blocks in order.  Each block is a vector of
its tag path, its words and its shape; names and words are hashed to fixed random
vectors, so the model has no vocabulary.  Reading both ways, it judges every
block with the whole page in view.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.html_blocks import Block, split_blocks
from orderloom.llm.page_layouts import lay_out
from orderloom.llm.texts import LOWER, WordHashes, draw

PATH, WORD, SHAPE = 48, 8, 4
BUCKETS = 4096
VECTORS = np.random.default_rng(5).normal(0, 1, (BUCKETS, PATH)).astype(np.float32)
WORD_VECTORS = np.ascontiguousarray(VECTORS[:, :WORD])


class Reader:
    """Turns blocks into input vectors; path vectors are remembered, as pages of a site share them."""

    def __init__(self, limit: int = 50_000):
        self.paths: dict[tuple[str, ...], np.ndarray] = {}
        self.words = WordHashes()
        self.limit = limit

    def vector(self, block: Block) -> np.ndarray:
        path = self.paths.get(block.path)
        if path is None:
            if len(self.paths) >= self.limit:
                self.paths.clear()
            names = sorted(set(block.path))
            path = self.paths[block.path] = VECTORS[[zlib.crc32(n.encode()) % BUCKETS for n in names]].sum(0) / 3
        found = block.text.encode("utf-8", "replace").translate(LOWER).split()
        hashes = np.fromiter(map(self.words.__getitem__, found), np.uint64, len(found))
        word = WORD_VECTORS[hashes % np.uint64(BUCKETS)].mean(0)
        shape = [np.log1p(len(found)) / 5, block.link_share, block.text[-1] in ".!?:;\"", 1.0]
        return np.concatenate([path, word, np.array(shape, np.float32)])


class BlockLabeller:
    """Two LSTMs, one per reading direction, and an output layer over both."""

    def __init__(self, hidden: int = 24, seed: int = 5):
        rng = np.random.default_rng(seed)
        n = PATH + WORD + SHAPE
        self.hidden = hidden
        self.gates = [rng.normal(0, 0.1, (n + hidden, 4 * hidden)).astype(np.float32) for _ in range(2)]
        self.out = rng.normal(0, 0.1, (2 * hidden + 1,)).astype(np.float32)

    def run(self, x: np.ndarray, real: np.ndarray, gates: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states of one direction; padding leaves the state as it is."""
        n, steps, h = len(x), x.shape[1], self.hidden
        state, cell = np.zeros((n, h), np.float32), np.zeros((n, h), np.float32)
        states, trace = np.zeros((n, steps, h), np.float32), []
        given = x @ gates[:x.shape[2]]
        for t in range(steps):
            z = given[:, t] + state @ gates[x.shape[2]:]
            s = 1 / (1 + np.exp(-np.clip(z[:, :3 * h], -30, 30)))
            i, f, o, g = s[:, :h], s[:, h:2 * h], s[:, 2 * h:], np.tanh(z[:, 3 * h:])
            on = real[:, t, None]
            new = np.where(on, f * cell + i * g, cell)
            squashed = np.tanh(new)
            trace.append((state, cell, i, f, o, g, squashed))
            state, cell = np.where(on, o * squashed, state), new
            states[:, t] = state
        return states, trace

    def scores(self, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        """Log-odds of being main text for each block, the states behind them and both traces."""
        ahead, first = self.run(x, real, self.gates[0])
        back, second = self.run(x[:, ::-1], real[:, ::-1], self.gates[1])
        states = np.concatenate([ahead, back[:, ::-1], np.ones((*real.shape, 1), np.float32)], axis=2)
        return states @ self.out, states, [first, second]

    def slope(self, x: np.ndarray, real: np.ndarray, trace: list, gates: np.ndarray, error: np.ndarray) -> np.ndarray:
        """Gradient of one direction's gates, back through time, from the error at each state."""
        h, total = self.hidden, np.zeros_like(gates)
        d_state, d_cell = np.zeros_like(error[:, 0]), np.zeros_like(error[:, 0])
        for t in range(x.shape[1] - 1, -1, -1):
            state, cell, i, f, o, g, squashed = trace[t]
            on = real[:, t, None]
            d_state = d_state + error[:, t]
            d_new = d_cell + d_state * o * (1 - squashed ** 2)
            z = np.concatenate([d_new * g * i * (1 - i), d_new * cell * f * (1 - f), d_state * squashed * o * (1 - o),
                                d_new * i * (1 - g ** 2)], axis=1) * on
            total[:x.shape[2]] += x[:, t].T @ z
            total[x.shape[2]:] += state.T @ z
            d_state = np.where(on, z @ gates[x.shape[2]:].T, d_state)
            d_cell = np.where(on, d_new * f, d_cell)
        return total

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], epochs: int = 6, batch: int = 32, rate: float = 0.01) -> BlockLabeller:
        params = [*self.gates, self.out]
        speeds, sizes = [np.zeros_like(p) for p in params], [np.full_like(p, 1e-8) for p in params]
        pages = sorted(pages, key=lambda p: len(p[0]))  # pages of a batch are about as long
        order = np.random.default_rng(5)
        for epoch in range(epochs):
            for b in order.permutation(-(-len(pages) // batch)):
                part = pages[b * batch:(b + 1) * batch]
                x, real = pad([v for v, _ in part])
                gold = np.zeros(real.shape, np.float32)
                for k, (_, roles) in enumerate(part):
                    gold[k, :len(roles)] = roles
                score, states, traces = self.scores(x, real)
                error = ((1 / (1 + np.exp(-np.clip(score, -30, 30))) - gold) * real / real.sum()).astype(np.float32)
                into = error[..., None] * self.out
                h = self.hidden
                slopes = [self.slope(x, real, traces[0], self.gates[0], into[..., :h]),
                          self.slope(x[:, ::-1], real[:, ::-1], traces[1], self.gates[1], into[:, ::-1, h:2 * h]),
                          np.einsum("bt,bth->h", error, states)]
                for p, g, m, v in zip(params, slopes, speeds, sizes, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    p -= rate * 0.7 ** epoch * m / (np.sqrt(v) + 1e-6)
        return self

    def label(self, pages: list[list[np.ndarray]], cells: int = 8192) -> list[np.ndarray]:
        """Whether each block of each page is main text; pages of similar length are read together."""
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
        while order:
            n = max(1, min(len(order), cells // len(pages[order[-1]])))
            now, order = order[-n:], order[:-n]
            x, real = pad([np.stack(pages[i]) for i in now])
            score = self.scores(x, real)[0]
            for i, row in zip(now, score, strict=True):
                out[i] = row[:len(pages[i])] > 0
        return out


def pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    x, real = np.zeros((len(pages), longest, pages[0].shape[1]), np.float32), np.zeros((len(pages), longest), bool)
    for i, page in enumerate(pages):
        x[i, :len(page)], real[i, :len(page)] = page, True
    return x, real


def train_labeller(texts: list[str], pages: int = 3000, seed: int = 5) -> BlockLabeller:
    """Learn from ``pages`` laid-out pages that hold pieces of ``texts``."""
    rng, reader = random.Random(seed), Reader()
    drawn = [lay_out(texts or ["a text of some words"], rng) for _ in range(pages)]
    return BlockLabeller().fit([(np.stack([reader.vector(b) for b in blocks]), np.array(roles)) for blocks, roles in drawn])


def extract_main_text(pages: DataFrame, sample_pages: int = 200, max_chars: int = 20_000, batch: int = 256) -> DataFrame:
    """The main text of every page: its article blocks in page order, joined by single spaces.

    The labeller is trained on texts of at most ``sample_pages`` pages of up to
    ``max_chars`` characters.  A null page, or one without main text, gives empty
    text.  One row per row of ``pages``; other columns are ignored.
    """
    short = pages.select("html").where(F.length("html") <= max_chars)
    different = short.agg(F.approx_count_distinct("html")).first()[0]
    sample = draw(short, "html", sample_pages, different).collect()
    labeller = train_labeller([b.text for row in sample for b in split_blocks(row[0])])

    @F.pandas_udf("string")
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = Reader()
        for series in batches:
            out = []
            for i in range(0, len(series), batch):
                split = [split_blocks(page) for page in series.iloc[i:i + batch]]
                labels = labeller.label([[reader.vector(b) for b in blocks] for blocks in split])
                out += [" ".join(b.text for b, main in zip(blocks, keep, strict=True) if main)
                        for blocks, keep in zip(split, labels, strict=True)]
            yield pd.Series(out, dtype=object)

    return (pages.select("page_id", "url", main_text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
