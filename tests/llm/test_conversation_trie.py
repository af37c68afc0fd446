"""The conversation trie against plain loops.  All turns are made up for the test."""

import hashlib
import random
import re

import pytest

from gridcast.llm import conversation_trie as trie

TURNS = "conv_id bigint, turn int, role string, text string, depth string"


def plain_trie(conversations):
    """The expected rows, from a dict of conv_id to its list of (role, text)."""
    members, ends = {}, {}
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
        ends.setdefault(tuple(turns), []).append(str(conv))
    rows = set()
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(o[:-1] == m for o in below if o)]
        saved = sum((len(members[m]) - 1) * len(re.findall(trie.WORD, m[-1][1])) for m in below if m)
        rows.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), len(children),
                  len(leaves), saved, hashlib.sha256(",".join(ends.get(node, [])).encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("segment, piece", [(trie.SEGMENT, trie.PIECE), (3, 20)])
def test_trie_matches_plain_loops(spark, monkeypatch, segment, piece):
    # the small bounds cut the paths and the forest into many pieces
    monkeypatch.setattr(trie, "SEGMENT", segment)
    monkeypatch.setattr(trie, "PIECE", piece)
    rng = random.Random(3)
    convs = {i: [(rng.choice("ua"), rng.choice(["hi", "hi  there", ""])) for _ in range(rng.randint(0, 5))]
             for i in range(40)}
    convs |= {i: [("u", "same words")] * 14 for i in range(50, 60)}
    convs[70] = [("u", "same words")] * 9 + [("a", "word " * 30_000)]
    rows = [(c, None if n == 0 else n, role or None, text or None, "x")
            for c, turns in convs.items() for n, (role, text) in enumerate(turns)]
    rows.append((None, 1, "u", "belongs to no conversation", "x"))
    got = trie.conversation_trie(spark.createDataFrame(rows, TURNS).repartition(3),
                                 spark.createDataFrame([(c,) for c in convs], "conv_id bigint"))
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(convs)


def test_no_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert trie.conversation_trie(none, none.select("conv_id")).count() == 0


def test_subtree_sums_of_deep_and_wide_forests():
    rng = random.Random(4)
    shapes = {"path": [i - 1 for i in range(3000)], "star": [-1] + [0] * 3000,
              "forest": [rng.randint(-1, i - 1) for i in range(3000)]}
    for parent in shapes.values():
        weights = [rng.randint(0, 9) for _ in parent]
        expected = list(weights)
        for i in reversed(range(len(parent))):
            if parent[i] >= 0:
                expected[parent[i]] += expected[i]
        assert trie.subtree_sums(parent, [weights]) == [expected]
