"""Shards against a plain heap over made-up documents."""

import heapq
import random
import zlib
from collections import Counter, defaultdict

from orderloom.llm import sharding

DOCS = "doc_id long, text string, shard string, total int, part string"  # the last three clash with inner names


def plain_loads(sizes, shards):
    heap = [(0, s) for s in range(shards)]
    for size in sorted(sizes, reverse=True):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
    return [load for load, _ in sorted(heap, key=lambda x: x[1])]


def test_equal_groups_are_dealt_as_one_by_one():
    rng = random.Random(8)
    for _ in range(200):
        shards = rng.randint(1, 7)
        counts = {rng.randint(1, 500): rng.choice([1, 2, 5, 60, 999]) for _ in range(rng.randint(1, 9))}
        sizes, until = sharding.plan_shards(counts, shards)
        got = [sum(s * int(n) for s, n in zip(sizes, column, strict=True)) for column in
               (until - [[0, *row[:-1]] for row in until.tolist()]).T]
        assert got == plain_loads([s for s, n in counts.items() for _ in range(n)], shards)
        assert until[:, -1].tolist() == [counts[s] for s in sizes]


def test_documents_are_sharded_whole(spark):
    rng = random.Random(9)
    texts = [None, "", "", "é" * 40_000] + ["copy " * 30] * 200 + ["w" * rng.randint(0, 300) for _ in range(900)]
    docs = [(i, t, "s", 1, "p") for i, t in enumerate(texts)] + [(4, texts[4], "s", 1, "p")] * 2
    rows = sharding.shard_documents(spark.createDataFrame(docs, DOCS), 5).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(d[0] for d in docs)
    places, loads, slots, groups = defaultdict(set), Counter(), defaultdict(list), Counter()
    for r in rows:
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 8, zlib.crc32(text))
        places[text].add(r["shard"])
        groups[text] += r["size"]
        loads[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(len(p) == 1 for p in places.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert [loads[s] for s in range(5)] == plain_loads(groups.values(), 5)


def test_shards_of_an_empty_table(spark):
    assert sharding.shard_documents(spark.createDataFrame([], DOCS)).count() == 0
