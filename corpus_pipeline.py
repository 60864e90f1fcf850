"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, works on everything the stage before
it kept, and returns the documents it keeps with their columns unchanged; the
last one returns the sequences.  ``run`` writes every stage's result and reads it
again, so a failed job resumes from files instead of the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderloom.llm import decontamination, language, line_quality, near_copies, packing
from orderloom.llm.queries import vocabulary
from orderloom.llm.texts import utf8
from orderloom.session import materialize
from orderloom.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: no letters, or no language with a score of at least 0.3."""
    identify = language.language_identifier(language.train_network(docs))
    return _keep(docs, identify(utf8("text")), lambda p: (p["lang_pred"] != language.UNKNOWN) & (p["score"] >= 0.3))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the word rules or consist mostly of boilerplate lines."""
    field = line_quality.train_line_field(docs, read_table(spark, sf_dir, "labels"))
    return _keep(docs, line_quality.quality_judge(field)(utf8("text")), lambda v: v["kept"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies (five-word shingles, similarity of 0.8 or more).

    Documents without words are in no group and stay.
    """
    groups = near_copies.group_near_copies(docs, size=5, percent=80).where("node is not null")
    # One (id, text) stands for its group, even where rows or ids repeat.
    chosen = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("c"))
    chosen = chosen.select(F.col("c.doc_id").alias("chosen_id"), F.col("c.node").alias("chosen_node"))
    mark, number = _new_name(docs, "node"), _new_name(docs, "number")
    marked = docs.withColumn(mark, near_copies.fingerprint(5)(utf8("text")))
    same = marked[mark].eqNullSafe(chosen["chosen_node"]) & marked["doc_id"].eqNullSafe(chosen["chosen_id"])
    first = Window.partitionBy(mark, "doc_id").orderBy(F.lit(0))
    return (marked.join(chosen, same, "left").withColumn(number, F.row_number().over(first))
            .where(F.col(mark).isNull() | (F.col("chosen_node").isNotNull() & (F.col(number) == 1)))
            .select(*docs.columns))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item, or a whole shorter item."""
    found = _new_name(docs, "found")
    out = decontamination.find_passages(docs, read_table(spark, sf_dir, "benchmark"), found)
    return out.where(F.size(F.col(found)["items"]) == 0).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of all documents in sequences of 1024."""
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken", None))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_documents),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data root."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


def _new_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    while name.lower() in {c.lower() for c in docs.columns}:
        name = f"_{name}"
    return name


def _keep(docs: DataFrame, verdict, condition) -> DataFrame:
    """Rows whose verdict meets a condition, with the columns of ``docs``."""
    name = _new_name(docs, "verdict")
    return docs.withColumn(name, verdict).where(condition(F.col(name))).select(*docs.columns)
