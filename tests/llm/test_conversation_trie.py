"""The prefix trie against all prefixes of small made-up conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from digisales.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, path string"


def expected(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for c, turns in sorted(talks.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    under = lambda node: [n for n in members if n[: len(node)] == node]
    kids = lambda node: [n for n in under(node) if len(n) == len(node) + 1]
    saved = lambda node: (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
    ends = lambda node: ",".join(str(c) for c in members[node] if len(talks[c]) == len(node))
    return sorted(
        (
            m[0], len(n), members[n[:-1]][0] if n else -1, len(m), len(kids(n)), sum(not kids(x) for x in under(n)),
            sum(map(saved, under(n))), hashlib.sha256(ends(n).encode()).hexdigest(),
        )
        for n, m in members.items()
    )


def found(frame) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in r) for r in frame.collect())


@pytest.mark.parametrize("range_turns", [5, 200_000])
def test_trie_matches_all_prefixes(spark, monkeypatch, range_turns):
    """Invented chats: copies in number, shared openings, one long chat, one without turns, null roles and texts."""
    monkeypatch.setattr(prefix_trie, "RANGE_TURNS", range_turns)
    monkeypatch.setattr(prefix_trie, "PIECE_BYTES", 64)
    r = random.Random(4)
    says = ["", "hi", "hi there", "one two three", "no"]
    talks = {c: [(r.choice(["user", "bot"]), r.choice(says)) for _ in range(r.randint(0, 4))] for c in range(-20, 150)}
    talks |= {c: [("user", "same"), ("bot", "same old words"), ("user", "bye")] for c in range(1000, 1090)}
    talks[2000] = [("user", f"turn {i}") for i in range(3000)]
    talks[2001] = talks[2000][:2500]
    rows = [
        (c, None if i == 0 else i, role if role != "bot" or text else None, text or None, 1, "own")
        for c, turns in talks.items() for i, (role, text) in enumerate(turns)
    ]
    talks = {c: [("" if role == "bot" and not text else role, text) for role, text in turns] for c, turns in talks.items()}
    short = {c: t for c, t in talks.items() if c < 2000}
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1, "own")], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in short], "conv_id long")
    assert found(prefix_trie.prefix_trie(turns.filter("conv_id < 2000"), ids)) == expected(short)
    long_ones = prefix_trie.prefix_trie(turns.filter("conv_id >= 2000")).collect()
    assert len(long_ones) == 3001
    assert {(n.n_convs, n.n_leaves, n.n_children) for n in long_ones} == {(2, 1, 1), (1, 1, 1), (1, 1, 0)}


def test_trie_of_no_conversations_is_empty(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
