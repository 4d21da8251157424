"""The conversation trie against a trie built in plain Python; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from curbside.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv_id)
    below = {node: [other for other in members if other[: len(node)] == node] for node in members}
    children = {node: [other for other in below[node] if len(other) == len(node) + 1] for node in members}
    rows = set()
    for node, ids in members.items():
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below[node] if other)
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        leaves = sum(not children[other] for other in below[node])
        rows.add((min(ids), len(node), parent, len(ids), len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def trie(spark, conversations):
    rows = [(c, k, *turn) for c, turns in conversations.items() for k, turn in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    random.Random(1).shuffle(rows)
    found = conversation_trie.trie_nodes(spark.createDataFrame(rows, SCHEMA), ids).collect()
    assert len(found) == len(set(found))
    return {tuple(row) for row in found}


def test_trie_equals_plain_python(spark):
    draw = random.Random(5)
    words = ["", "a", "ab", "Ünï 🙂", "b" * 3000]
    conversations = {c: [(draw.choice(["", "user", "usera"]), draw.choice(words)) for _ in range(draw.randrange(5))] for c in range(150)}
    conversations |= {1000 + c: [("user", "hello"), ("bot", "hi")] for c in range(300)}  # one very frequent conversation
    conversations |= {5: conversations[1000] + [("user", "bye")], 7: [("user", str(k)) for k in range(400)]}
    assert trie(spark, conversations) == plain_trie(conversations)


def test_role_and_text_are_kept_apart(spark):
    assert len(trie(spark, {1: [("ab", "c")], 2: [("a", "bc")]})) == 3


def test_odd_turns(spark):
    """Nulls count as empty, a null turn comes first, repeated rows are turns, and rows without a conversation go."""
    rows = [(1, None, None, "x"), (1, 0, "user", None), (1, 0, "user", None), (None, 0, "user", "lost"), (2, 3, "", "x")]
    found = conversation_trie.trie_nodes(spark.createDataFrame([(*row, "own") for row in rows], SCHEMA + ", chars string"))
    expected = plain_trie({1: [("", "x"), ("user", ""), ("user", "")], 2: [("", "x")]})
    assert {tuple(row) for row in found.collect()} == expected
    assert conversation_trie.trie_nodes(spark.createDataFrame([], SCHEMA)).isEmpty()
