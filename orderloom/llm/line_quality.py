"""Document quality from labelled lines.

A linear-chain conditional random field reads one feature vector per line and
labels each line as content or boilerplate by Viterbi decoding.  A document is
kept if enough of its bytes lie in content lines.  Simple word statistics are
computed beside it, and documents that fail those are rejected outright.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.texts import utf8, words

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
UPPER, DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
CONTINUATION = bytes(range(128, 192))  # all bytes of a code point but its first
N_FEATURES = 9
VERDICT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, content_share double, kept boolean")


def repeated_window_words(found: list[bytes]) -> int:
    """Words that lie in a 3-word window occurring at least twice."""
    windows = list(zip(found, found[1:], found[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total, covered = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(i, covered)
            covered = i + 3
    return total


def line_features(line: bytes, found: list[bytes], seen: bool) -> list[float]:
    """Shares and lengths that tell prose from tables, shouting, symbols and repetition."""
    n, k = len(line), len(found)
    return [
        1.0,
        min(math.log1p(k) / 5, 2.0),
        min(5 * (n - len(line.translate(None, SYMBOLS))) / n, 2.0),
        2 * (n - len(line.translate(None, UPPER))) / n,
        2 * (n - len(line.translate(None, DIGITS))) / n,
        min(10 * line.count(b"!") / n, 2.0),
        len(set(found)) / k,
        float(line.rstrip()[-1:] in b".?!:;\""),
        float(seen),
    ]


def document_lines(text: bytes) -> tuple[list[bytes], list[list[float]], int]:
    """Lines with a word, their features, and how many equal an earlier line."""
    lines, features, seen = [], [], set()
    for line in text.split(b"\n"):
        if found := line.split():
            features.append(line_features(line, found, line in seen))
            lines.append(line)
            seen.add(line)
    return lines, features, len(lines) - len(seen)


class LineField:
    """The conditional random field: state weights (2, features) and transition scores (2, 2); state 1 is content."""

    def __init__(self, state: np.ndarray, moves: np.ndarray):
        self.state, self.moves = state, moves

    def decode(self, features: list[list[float]]) -> list[int]:
        """The most probable label sequence of one document's lines."""
        if not features:
            return []
        scores = (np.array(features) @ self.state.T).tolist()
        (m00, m01), (m10, m11) = self.moves.tolist()
        (a, b), back = scores[0], []
        for e0, e1 in scores[1:]:
            from0, from1 = a + m00 >= b + m10, a + m01 >= b + m11
            back.append((0 if from0 else 1, 0 if from1 else 1))
            a, b = (a + m00 if from0 else b + m10) + e0, (a + m01 if from1 else b + m11) + e1
        label = int(b > a)
        path = [label]
        for step in reversed(back):
            label = step[label]
            path.append(label)
        return path[::-1]


def fit_line_field(documents: list[tuple[list[list[float]], list[int]]], epochs: int = 120, max_lines: int = 64,
                   rate: float = 0.1, decay: float = 1e-3) -> LineField:
    """Fit by gradient ascent on the conditional likelihood (forward-backward over padded batches).

    ``documents`` holds (features, labels) per document; longer ones are cut
    into pieces of ``max_lines`` lines.  Without both labels there is nothing to
    tell apart, and every line counts as content.
    """
    pieces = [(x[i:i + max_lines], y[i:i + max_lines]) for x, y in documents for i in range(0, len(x), max_lines)]
    if len({label for _, y in pieces for label in y}) < 2:
        return LineField(np.stack([np.zeros(N_FEATURES), np.eye(N_FEATURES)[0]]), np.zeros((2, 2)))
    n, longest = len(pieces), max(len(x) for x, _ in pieces)
    x, y, real = np.zeros((n, longest, N_FEATURES)), np.zeros((n, longest), int), np.zeros((n, longest))
    for i, (features, labels) in enumerate(pieces):
        x[i, :len(features)], y[i, :len(labels)], real[i, :len(labels)] = features, labels, 1
    # Both labels weigh the same, however rare one is.
    share = (y * real).sum() / real.sum()
    weight = (real * np.where(y == 1, 0.5 / share, 0.5 / (1 - share))).sum(1) / real.sum(1)
    gold = np.eye(2)[y] * real[..., None]
    both = np.einsum("bti,btj->bij", gold[:, :-1], gold[:, 1:])
    state, moves = np.zeros((2, N_FEATURES)), np.zeros((2, 2))
    speed = [np.zeros_like(state), np.zeros_like(moves)]
    size = [np.zeros_like(state), np.zeros_like(moves)]
    for step in range(1, epochs + 1):
        emit = x @ state.T * real[..., None]
        ahead, behind = np.zeros((n, longest, 2)), np.zeros((n, longest, 2))
        ahead[:, 0] = emit[:, 0]
        for t in range(1, longest):
            here = np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1) + emit[:, t]
            ahead[:, t] = np.where(real[:, t, None] > 0, here, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            here = np.logaddexp.reduce(moves + (emit[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
            behind[:, t] = np.where(real[:, t + 1, None] > 0, here, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        node = np.exp(ahead + behind - total[:, None, None]) * real[..., None]
        pair = np.exp(ahead[:, :-1, :, None] + moves + (emit + behind)[:, 1:, None, :] - total[:, None, None, None])
        pair = (pair * real[:, 1:, None, None]).sum(1)
        up = [np.einsum("b,bts,btf->sf", weight, gold - node, x) / n - decay * state,
              np.einsum("b,bij->ij", weight, both - pair) / n - decay * moves]
        for p, g, m, v in zip((state, moves), up, speed, size, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p += rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return LineField(state, moves)


def train_line_field(docs: DataFrame, labels: DataFrame, per_class: int = 800, max_chars: int = 20_000) -> LineField:
    """Learn from at most ``per_class`` good and as many bad labelled documents of up to ``max_chars`` characters.

    A line takes the label of its document, but a line that also occurs in a
    good document is content wherever it stands.
    """
    marked = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    chosen = reduce(DataFrame.union, (marked.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
                                      for q in (0, 1))).distinct()
    # At most 2 * per_class ids are broadcast.
    rows = (docs.select("doc_id", "text").where(F.length("text") <= max_chars).join(F.broadcast(chosen), "doc_id")
            .select(utf8("text"), "quality").orderBy(F.xxhash64("text")).limit(4 * per_class).collect())
    rows = [(bytes(text), quality) for text, quality in rows]
    read = [(*document_lines(text)[:2], quality) for text, quality in rows]
    good = {line for lines, _, quality in read if quality for line in lines}
    return fit_line_field([(x, [int(line in good) for line in lines]) for lines, x, _ in read if lines])


def judge(text: bytes | None, field: LineField, min_words: int, min_share: float) -> tuple:
    """The values of ``VERDICT`` for one text."""
    text = text or b""
    found = words(text)
    lines, features, repeats = document_lines(text)
    n_repeat = repeated_window_words(found)
    failed = len(found) < min_words or 100 * n_repeat > 50 * len(found)
    share = 0.0
    if lines:
        sizes = [len(line) for line in lines]
        share = sum(s for s, label in zip(sizes, field.decode(features), strict=True) if label) / sum(sizes)
    return (len(found), len(text.translate(None, SPACES + CONTINUATION)), len(text) - len(text.translate(None, SYMBOLS)),
            repeats, n_repeat, failed, share, not failed and share >= min_share)


def quality_judge(field: LineField, min_words: int = 50, min_share: float = 0.5):
    """A function from a column of UTF-8 bytes to a struct of word statistics, content share and verdict.

    Null and empty texts have no words, so they fail the word minimum.
    """

    @F.pandas_udf(VERDICT)
    def verdict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in VERDICT.split(", ")]
        for batch in batches:
            yield pd.DataFrame([judge(t, field, min_words, min_share) for t in batch], columns=names)

    return verdict


def assess_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Word statistics, content share and keep verdict of every document.

    One row per row of ``docs``, repeated rows included; other columns are ignored.
    """
    verdict = quality_judge(train_line_field(docs, labels))
    return docs.select("doc_id", verdict(utf8("text")).alias("v")).select("doc_id", "v.*")
