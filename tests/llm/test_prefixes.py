"""The tree of conversation prefixes against a plain version, and its tries alone."""

import hashlib
import random
from collections import defaultdict

import pytest

from marquee.llm import prefixes


def plain(conversations):
    """Each node by its turns: its members, in lists that Python compares."""
    members = defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows, below = set(), {}
    for node in sorted(members, key=len, reverse=True):
        mine, under = members[node], [below[c] for c in children[node]]
        size = len(node[-1][1].encode()) if node else 0
        below[node] = (sum(x for x, _ in under) or 1, sum(x for _, x in under) + (len(mine) - 1) * size)
        ends = ",".join(str(c) for c in mine if len(conversations[c]) == len(node))
        rows.add((mine[0], len(node), members[node[:-1]][0] if node else None, len(mine), len(children[node]), *below[node],
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def made_up(seed, count=400):
    """Invented conversations of 'user' and 'assistant' turns that share beginnings: copies, extensions and long ones."""
    draw, out = random.Random(seed), {}
    for c in range(count):
        base = out[draw.randrange(c)] if c and draw.random() < 0.8 else []
        cut = len(base) if draw.random() < 0.5 else draw.randrange(len(base) + 1)
        new = [(("user", "assistant")[i % 2], draw.choice(["", "yes", "né", "a longer answer"])) for i in range(draw.choice([0, 0, 1, 2, 3, 40]))]
        out[c] = base[:cut] + new
    return {c * 7 % 1009: turns for c, turns in out.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_tree_equals_a_plain_version(spark, seed):
    conversations = made_up(seed)
    rows = [(c, i, *t) for c, turns in conversations.items() for i, t in enumerate(turns)]
    turns = spark.createDataFrame(random.Random(0).sample(rows, len(rows)), "conv_id long, turn int, role string, text string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    out = prefixes.prefix_tree(turns, ids).collect()
    assert len(out) == len(set(out)) and {tuple(r) for r in out} == plain(conversations)


def test_a_trie_finds_where_paths_leave_it():
    conversations = made_up(9, 600)
    trie, count = prefixes.Trie(), defaultdict(int)
    for c, turns in conversations.items():
        path = [prefixes.ROOT]
        for t in turns:
            path.append(hashlib.sha256(path[-1] + repr(t).encode()).digest()[:prefixes.WIDTH])
        for p in path:
            count[p] += 1
        trie.insert(b"".join(path), bytes(8 * len(path)), 1, c)
    import pyarrow as pa

    rows = trie.rows(pa.int64()).to_pylist()
    assert len(rows) == len(count) and {r["node"]: r["through"] for r in rows} == count
    assert len(trie.top) <= 2 * len(conversations)


def test_nulls_ties_and_empty_tables(spark):
    rows = [(1, None, None, None), (1, 1, "user", "b"), (1, 1, "user", "b"), (2, None, "", ""), (2, 3, "user", "b"), (None, 1, "user", "x"),
            (3, None, None, ""), (3, 0, "user", "x" * 500_000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert {tuple(r) for r in prefixes.prefix_tree(turns).collect()} == plain(
        {1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", ""), ("user", "b")], 3: [("", ""), ("user", "x" * 500_000)]})
    assert prefixes.prefix_tree(turns.limit(0)).count() == 0
    assert prefixes.prefix_tree(turns.limit(0), turns.select("conv_id").where("conv_id = 2").distinct()).count() == 1


def test_long_end_lists_are_hashed_in_order(spark):
    ids = spark.range(1, 30_001).withColumnRenamed("id", "conv_id").repartition(7)
    row = prefixes.prefix_tree(spark.createDataFrame([], "conv_id long, turn int, role string, text string"), ids).first()
    assert row.n_convs == 30_000 and row.ends_sha256 == hashlib.sha256(",".join(map(str, range(1, 30_001))).encode()).hexdigest()
