"""Word splitting on UTF-8 bytes and bounded training samples, shared by the text operators.

Texts reach Python as UTF-8 bytes: both word definitions below split at ASCII
characters only, so bytes and code points give the same words, and
``bytes.translate`` and ``bytes.split`` run at memory speed.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# A-Z become a-z; every other byte stays.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))

# As LOWER, and every ASCII character that is neither a letter nor a digit becomes a space.
LOWER_ALPHANUMERIC = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in LOWER)


def utf8(column: str | Column) -> Column:
    """The UTF-8 bytes of a text column; null stays null."""
    return (F.col(column) if isinstance(column, str) else column).cast("string").cast("binary")


def words(text: bytes | None) -> list[bytes]:
    """Runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return text.split() if text else []


class WordHashes(dict):
    """64-bit hashes of words, remembered up to ``limit`` words."""

    def __init__(self, limit: int = 200_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def draw(rows: DataFrame, column: str, n: int, total: int) -> DataFrame:
    """``n`` rows with different texts of about ``total``, drawn by a hash of the text column, so that every run draws the same.

    Only a share of hashes that holds about twice the wanted texts is sorted, so
    what one task and the driver get does not grow with the table.  Copies of a
    text count once, else a large group of them could fill the sample.
    """
    place = F.pmod(F.xxhash64(column), F.lit(1 << 40))
    drawn = rows.where(place < min(1.0, 2 * n / max(total, 1)) * (1 << 40)).dropDuplicates([column])
    return drawn.orderBy(place, column).limit(n)


def training_sample(docs: DataFrame, label: str, per_class: int, max_chars: int) -> DataFrame:
    """At most ``per_class`` different texts (text, label) of each class, among texts of 1 to ``max_chars`` characters.

    All classes are drawn in one pass, each as in ``draw``, and come in a fixed order.
    """
    known = docs.select("text", label).where(F.length("text").between(1, max_chars) & F.col(label).isNotNull())
    counts = known.groupBy(label).agg(F.approx_count_distinct("text").alias("texts_in_class"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 40))
    # The counts have one row for each class; texts outside the drawn share never leave their task.
    drawn = (known.join(F.broadcast(counts), label).where(place < F.least(F.lit(1.0), 2 * per_class / F.col("texts_in_class")) * (1 << 40))
             .dropDuplicates([label, "text"]))
    first = Window.partitionBy(label).orderBy(place, "text")
    return (drawn.withColumn("place_in_class", F.row_number().over(first)).where(F.col("place_in_class") <= per_class)
            .orderBy(label, "place_in_class").select("text", label))
