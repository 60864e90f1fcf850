"""The trie of all conversations: which first turns they share, and what sharing them saves.

A node is a sequence of first turns.  Every prefix of every conversation gets a
name made from its content, by cutting sequences at half their depth again and
again: the turns above a cut name the root below it, after which the upper trie
and the lower ones are independent and are cut at the same time.  A name is thus
made in as many steps as the depth has binary digits, and long conversations are
spread over many rows.  Totals of the lower tries are then added to all nodes
above them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderloom.session import materialize

# Depths of a conversation that share a row while names are made.
SPAN = 64
# Rows of a conversation that a task orders or adds up at once.
PART = 4096


def number_turns(conversations: DataFrame, by: str = "turn") -> DataFrame:
    """Turns as (conv_id, at, role, text): ``at`` counts from 0 in the order of ``turn``, null first.

    Ties are ordered by role and text, null roles and texts become empty, and
    rows without a conversation are left out.  Turns are numbered in parts, so
    a very long conversation is not sorted by one task.
    """
    turns = conversations.where("conv_id is not null").select(
        "conv_id", by, *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    part = F.coalesce(F.floor(F.col(by) / PART), F.lit(-1 << 60)).alias("part")
    inside = Window.partitionBy("conv_id", "part").orderBy(by, "role", "text")
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = turns.groupBy("conv_id", part).count().select("conv_id", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    return (turns.withColumn("part", part).withColumn("at", F.row_number().over(inside) - 1).join(sizes, ["conv_id", "part"])
            .select("conv_id", (F.col("at") + F.col("earlier")).alias("at"), "role", "text"))


def joined_name(root: str | Column, steps: Column) -> Column:
    return F.md5(F.concat(root, F.array_join(steps["digest"], "")))


def cut_in_halves(pieces: DataFrame, height: int) -> DataFrame:
    """Cut (conv_id, start, root, steps) at half their height until each piece is one node.

    ``root`` names what lies above a piece.
    """
    while height > 1:
        height //= 2
        upper = F.struct("start", "root", F.slice("steps", 1, height).alias("steps"))
        lower = F.struct((F.col("start") + height).alias("start"), joined_name("root", F.slice("steps", 1, height)).alias("root"),
                         F.slice("steps", height + 1, height).alias("steps"))
        halves = F.when(F.size("steps") > height, F.array(upper, lower)).otherwise(F.array(upper))
        pieces = pieces.select("conv_id", F.explode(halves).alias("piece")).select("conv_id", "piece.*")
    return pieces


def name_prefixes(steps: DataFrame, deepest: int) -> DataFrame:
    """Name every prefix of the sequences (conv_id, depth, step); equal prefixes get equal names.

    ``step`` is a struct with the ``digest`` of what it adds.  Depths are whole
    numbers from 0 to at most ``deepest``.  Sequences longer than ``SPAN`` are
    cut into spans, and the sequences of spans are named first, in the same way.
    """
    spans = (steps.groupBy("conv_id", F.floor(F.col("depth") / SPAN).alias("span"))
             .agg(F.array_sort(F.collect_list(F.struct("depth", "step")))["step"].alias("steps")))
    if deepest < SPAN:
        spans = spans.withColumn("root", F.lit(""))
    else:
        spans = materialize(spans, "spans")
        whole = spans.select("conv_id", F.col("span").alias("depth"), F.struct(joined_name(F.lit(""), F.col("steps")).alias("digest")).alias("step"))
        above = name_prefixes(whole, deepest // SPAN).select("conv_id", (F.col("depth") + 1).alias("span"), F.col("name").alias("root"))
        spans = spans.join(above, ["conv_id", "span"], "left").withColumn("root", F.coalesce("root", F.lit("")))
    pieces = cut_in_halves(spans.select("conv_id", (F.col("span") * SPAN).alias("start"), "root", "steps"), SPAN)
    return pieces.select("conv_id", F.col("start").alias("depth"), joined_name("root", F.col("steps")).alias("name"),
                         F.col("steps")[0].alias("step"))


def prefix_members(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, name, n_bytes, ends) for every prefix of every conversation, the empty one included.

    ``n_bytes`` is the size of the prefix's last text, and ``ends`` tells
    whether it is the whole conversation.
    """
    lengths = turns.groupBy("conv_id").count()
    digest = F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"))
    steps = turns.select("conv_id", (F.col("at") + 1).alias("depth"), digest.alias("digest"), F.octet_length("text").cast("long").alias("n_bytes"))
    tops = conversations.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit("").alias("digest"), F.lit(0).cast("long").alias("n_bytes"))
    steps = materialize(steps.union(tops).join(lengths, "conv_id", "left").select(
        "conv_id", "depth", F.struct("digest", "n_bytes", (F.col("depth") == F.coalesce("count", F.lit(0))).alias("ends")).alias("step")), "turns")
    deepest = steps.agg(F.max("depth")).first()[0] or 0
    return materialize(name_prefixes(steps, deepest).select("conv_id", "depth", "name", "step.n_bytes", "step.ends"), "prefixes")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node where each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``;
    ``conversations`` may list more ids, for conversations without a turn.
    Turns are taken as in ``number_turns``.

    Nodes have ``name``, ``conv_id`` (the smallest that starts this way; its
    first ``depth`` turns are the node's), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens``: the bytes
    that are stored or computed once instead of for every conversation, in the
    node's whole subtree.  The second table has ``name`` and ``conv_id``.
    Without conversations both are empty.  Repeated turns count each; other
    columns are ignored.
    """
    ids = turns.select("conv_id")
    ids = (ids if conversations is None else ids.union(conversations.select("conv_id"))).where("conv_id is not null").distinct()
    members = prefix_members(number_turns(turns), ids)
    nodes = members.groupBy("name").agg(F.min("conv_id").alias("first"), ((F.count("*") - 1) * F.max("n_bytes")).alias("saved"),
                                        F.every("ends").cast("long").alias("leaf"))
    # Each node's own figures are kept on the way of its smallest conversation.
    own = F.col("conv_id") == F.col("first")
    part = F.floor(F.col("depth") / PART).alias("part")
    ways = materialize(members.join(nodes, "name").select(
        "name", "conv_id", "depth", part, "first", F.when(own, F.col("saved")).otherwise(0).alias("saved"),
        F.when(own, F.col("leaf")).otherwise(0).alias("leaf")), "ways")
    # From each node down to its conversation's end, all that this conversation holds; parts of a way meet in a small table.
    down, parts = Window.partitionBy("conv_id", "part").orderBy(F.desc("depth")), Window.partitionBy("conv_id").orderBy("part")
    below = parts.rowsBetween(1, Window.unboundedFollowing)
    met = (ways.groupBy("conv_id", "part").agg(F.sum("saved").alias("s"), F.sum("leaf").alias("l"), F.max("first").alias("f"))
           .select("conv_id", "part", F.coalesce(F.sum("s").over(below), F.lit(0)).alias("saved_below"),
                   F.coalesce(F.sum("l").over(below), F.lit(0)).alias("leaves_below"), F.lag("f").over(parts).alias("first_above")))
    totals = (ways.withColumns({"saved": F.sum("saved").over(down), "leaf": F.sum("leaf").over(down), "above": F.lead("first").over(down)})
              .join(met, ["conv_id", "part"])
              .groupBy("name", "depth")
              .agg(F.min("conv_id").alias("conv_id"), F.min_by(F.coalesce("above", "first_above"), "conv_id").alias("parent_conv_id"),
                   F.count("*").alias("n_convs"), F.sum(F.col("leaf") + F.col("leaves_below")).alias("n_leaves"),
                   F.sum(F.col("saved") + F.col("saved_below")).alias("saved_tokens")))
    totals = materialize(totals, "nodes")
    children = (totals.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
                .agg(F.count("*").alias("n_children")))
    nodes = totals.join(children, ["conv_id", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    return nodes, members.where("ends").select("name", "conv_id")


def hash_id_lists(ends: DataFrame) -> DataFrame:
    """(name, ends_sha256): SHA-256 of each name's ids in ascending order, joined by commas.

    Ids are first joined in short runs; a list of any length then passes
    through one hash, run by run.
    """
    runs = (ends.groupBy("name", F.floor(F.col("conv_id") / PART).alias("run"))
            .agg(F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids")))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, state = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch["name"], batch["ids"], strict=True):
                if key == name:
                    state.update(b",")
                else:
                    if state:
                        done.append((name, state.hexdigest()))
                    name, state = key, hashlib.sha256()
                state.update(ids.encode())
            yield pd.DataFrame(done, columns=["name", "ends_sha256"])
        if state:
            yield pd.DataFrame([(name, state.hexdigest())], columns=["name", "ends_sha256"])

    return runs.repartition("name").sortWithinPartitions("name", "run").mapInPandas(digest, "name string, ends_sha256 string")


def report_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of ``build_trie`` with a checksum of the conversations that end at each, instead of names."""
    nodes, ends = build_trie(turns, conversations)
    none = F.lit(hashlib.sha256().hexdigest())
    return nodes.join(hash_id_lists(ends), "name", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", none).alias("ends_sha256"))
