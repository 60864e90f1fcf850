"""The prefix trie against a plain version over made-up conversations."""

import hashlib
import random
from collections import defaultdict

from orderloom.llm import prefix_trie

TURNS = "conv_id long, turn int, role string, text string, name string, depth string"  # the last two clash with inner names


def plain_nodes(turns, ids):
    """Expected rows by walking every prefix of every conversation."""
    own = defaultdict(list)
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv in sorted({*own, *ids}):
        path = tuple(x[2:] for x in sorted(own[conv]))
        for d in range(len(path) + 1):
            members[path[:d]].append((conv, len(path)))
    rows = {}
    for prefix, convs in members.items():
        below = [p for p in members if p[:len(prefix)] == prefix]
        parents = {p[:-1] for p in members if p}
        ends = ",".join(str(c) for c, n in convs if n == len(prefix))
        rows[convs[0][0], len(prefix)] = (
            members[prefix[:-1]][0][0] if prefix else None, len(convs), sum(1 for p in members if p and p[:-1] == prefix),
            sum(p not in parents for p in below), sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
            hashlib.sha256(ends.encode()).hexdigest())
    return rows


def report(spark, turns, ids=()):
    extra = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    rows = prefix_trie.report_nodes(spark.createDataFrame(turns, TURNS), extra).collect()
    assert len({r[:2] for r in rows}) == len(rows)
    return {tuple(r[:2]): tuple(r[2:]) for r in rows}


def test_trie_equals_a_plain_walk(spark, monkeypatch):
    rng = random.Random(5)
    turns = [(c, t, rng.choice(["user", None]), rng.choice("ab") * rng.randint(0, 2) + "é", "n", "d")
             for c in range(40) for t in range(rng.randint(0, 6))]
    turns += [(3, None, "user", None, "n", "d"), (3, 2, "user", "again", "n", "d"), (3, 2, "user", "again", "n", "d"), (None, 1, "user", "x", "n", "d")]
    turns += [(c, t, "user", "long", "n", "d") for c in (50, 51, -7) for t in range(30 + c // 50)]  # longer than many spans
    want = plain_nodes(turns, [60, 61])
    assert report(spark, turns, [60, 61]) == want
    monkeypatch.setattr(prefix_trie, "SPAN", 4)
    monkeypatch.setattr(prefix_trie, "PART", 8)
    assert report(spark, turns, [60, 61]) == want


def test_trie_without_turns(spark):
    assert report(spark, []) == {}
    assert report(spark, [], [4, 9]) == plain_nodes([], [4, 9])
