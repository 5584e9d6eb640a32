"""The trie of conversation beginnings against a plain one; all conversations are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from marshlens.llm.prefix_trie import SpillingQueue, build_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv_id)
    rows = []
    for node, ids in members.items():
        under = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        rows.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
            sum(len(n) == len(node) + 1 for n in under), sum(n not in parents for n in under),
            sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in under if n),
            hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up(seed, n):
    """Conversations that share beginnings, some of them whole."""
    chance, known = random.Random(seed), {}
    for conv_id in random.Random(seed).sample(range(1000), n):
        start = chance.choice(list(known.values())) if known else []
        more = [(chance.choice(["user", "assistant", ""]), chance.choice(["", "Hello", "né", "Thanks! " * 9]))
                for _ in range(chance.randrange(4))]
        known[conv_id] = start[:chance.randrange(len(start) + 1)] + more
    return known


@pytest.mark.parametrize("shard_members", [1, 4, 2000])
def test_nodes_equal_those_of_a_plain_trie(spark, shard_members):
    known = made_up(3, 70) | {1001: [("user", "Good day")] * 40, 1002: [("user", "Good day")] * 35}
    rows = [(c, None if d == 0 else d, role or None, text or None, "x")
            for c, turns in known.items() for d, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in known], "conv_id long")
    found = build_trie(spark.createDataFrame(rows, SCHEMA), ids, shard_members)
    assert sorted(map(tuple, found.collect()), key=str) == plain_trie(known)


def test_no_conversations_make_no_nodes(spark):
    assert build_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_the_queue_returns_what_it_has_spilled_in_order():
    queue, chance = SpillingQueue(most=10), random.Random(1)
    entries = [(chance.randrange(50), b"x", k) for k in range(300)]
    for entry in entries[:200]:
        queue.push(entry)
    first = list(queue.pop_up_to((20, b"x", float("inf"))))
    assert first == sorted(e for e in entries[:200] if e[0] <= 20)
    for entry in entries[200:]:
        queue.push(entry)
    assert list(queue.pop_up_to((99,))) == sorted(set(entries) - set(first))
