"""Shared openings of made-up dialogues against a plain trie, and list sums against a walk."""

import hashlib
import random
from collections import defaultdict

import pytest

from cdclake.llm import prefix_trie
from cdclake.llm.linked_lists import sums_before
from cdclake.llm.prefix_trie import conversation_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
TURNS = "conv_id long, turn long, role string, text string, node int"


def plain(said):
    """One row per node from ``{conv_id: [(role, text), ...]}``."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in said.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in below)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(said[c]) == len(node))
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                     leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_trie_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "PIECE", 7)
    rng = random.Random(2)
    said = {c: [("user", rng.choice("abc")) if d % 2 == 0 else ("bot", rng.choice(["yes", "é"])) for d in range(rng.randrange(1, 7))]
            for c in range(0, 900, 3)}
    said |= {1: [("user", "a")] * 3_000, 4: [("user", "a")] * 2_999 + [("", "")], 10 ** 12: said[3]}
    said |= {c: [("user", "a"), ("bot", "same")] for c in range(2_000, 2_400)}
    rows = [(c, None if d == 0 else d, role or None, text or None, 0) for c, turns in said.items() for d, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS)
    silent = spark.createDataFrame([(1,), (7,), (8,), (8,)], "conv_id long")
    found = conversation_trie(turns, silent)
    rows = found.collect()
    assert sorted((tuple(r[c] for c in COLUMNS) for r in rows), key=str) == plain(said | {7: [], 8: []})
    places = sorted(p for r in rows for p in (r["enter"], r["leave"]))
    assert places == list(range(2 * len(rows)))
    assert conversation_trie(turns.limit(0)).count() == 0


def test_one_conversation_spreads_over_tasks(spark):
    """Digests carry over where a dialogue is cut between tasks, whatever stands around it."""
    said = {5: [("a", str(d % 7)) for d in range(40_000)], 6: [("a", str(d % 7)) for d in range(20_000)], 9: [("a", "0")]}
    turns = spark.createDataFrame([(c, d, *turn, 0) for c, own in said.items() for d, turn in enumerate(own)], TURNS)
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = prefix_trie.prefixes(turns).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    digests = defaultdict(set)
    for r in rows:
        digests[r["depth"]].add((r["p1"], r["p2"]))
    assert len(rows) == 60_001 and sorted(digests) == list(range(1, 40_001)) and all(len(x) == 1 for x in digests.values())
    following = {r["depth"]: (r["q1"], r["q2"]) for r in rows}
    assert all({following[d + 1]} == digests[d] for d in range(1, 40_000)) and following[1] == (0, 0)


def test_conversations_without_an_id_or_speaker(spark):
    rows = [(None, 1, None, "x", 1), (None, 1, None, "x", 1), (3, None, "", "x", 2)]
    found = {(r["conv_id"], r["depth"]): (r["n_convs"], r["saved_tokens"]) for r in conversation_trie(spark.createDataFrame(rows, TURNS)).collect()}
    assert found == {(3, 0): (2, 1), (3, 1): (2, 1), (None, 2): (1, 0)}


@pytest.mark.parametrize("near", [True, False])
def test_sums_along_lists(spark, near):
    """Two lists whose neighbours have close ids, or ids at random."""
    ids = list(range(0, 30_000, 3))
    if not near:
        random.Random(1).shuffle(ids)
    lists = [ids[:2_000], ids[2_000:]]
    rows = [(a, b, a % 5, 1) for own in lists for a, b in zip(own, [*own[1:], None])]
    found = {r["id"]: (r["w"], r["n"]) for r in sums_before(spark.createDataFrame(rows, "id long, next long, w int, n int"), ["w", "n"]).collect()}
    for own in lists:
        total = 0
        for n, i in enumerate(own):
            assert found[i] == (total, n)
            total += i % 5
