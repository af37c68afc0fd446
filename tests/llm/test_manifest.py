"""The manifest against a tree built level by level."""

import hashlib

import pytest
from pyspark.sql import functions as F

from gridcast.llm import manifest as m


def digest(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and each leaf's siblings level by level."""
    proofs, level, under = [[] for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(level) > 1:
        runs = range(0, len(level), m.FANOUT)
        for at, members in enumerate(under):
            low = at // m.FANOUT * m.FANOUT
            for i in members:
                proofs[i].append("".join(level[low:at] + level[at + 1:low + m.FANOUT]))
        under = [sum(under[r:r + m.FANOUT], []) for r in runs]
        level = [digest(level[r:r + m.FANOUT]) for r in runs]
    return level[0], proofs


@pytest.mark.parametrize("levels", [m.LEVELS, 1])
def test_manifest_matches_plain_tree(spark, monkeypatch, levels):
    # with one level a block has 8 nodes, so that trees have several tiers of blocks
    monkeypatch.setattr(m, "LEVELS", levels)
    monkeypatch.setattr(m, "BLOCK", m.FANOUT ** levels)
    sizes = {None: 9, "": 1, "a": 8, "b": 64, "c": 65, "d": 150, "é": 2, "z": 3, "zz": 1, "zzz": 17}
    rows = [(i * 40 + n, group, None if i % 7 == 0 else f"Text {i} ü", "x")
            for n, (group, size) in enumerate(sizes.items()) for i in range(size)]
    # repeated rows and null keys are leaves like all others
    rows += [(5, "z", "again", "x"), (5, "z", "again", "x"), (None, "z", None, "x")]
    table = spark.createDataFrame(rows, "id bigint, lang string, text string, root_ string").repartition(4)
    leaves = table.withColumn("leaf", m.leaf_digest([F.col("id"), F.col("text")]))
    got = m.manifest(leaves, "lang", "id", "leaf").withColumn(
        "folded", m.folded_root(F.col("leaf"), F.col("proof"), F.col("places"))).withColumn(
        "forged", m.folded_root(F.sha2(F.lit("other").cast("binary"), 256), F.col("proof"), F.col("places"))).collect()

    def leaf(row):
        return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2]))

    trees = {}
    for group in sizes:
        own = sorted((r for r in rows if r[1] == group), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[group] = [leaf(r) for r in own]
    names = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    root, above = plain_tree([plain_tree(trees[g])[0] for g in names])
    expected = []
    for group, top in zip(names, above):
        subroot, proofs = plain_tree(trees[group])
        expected += [(group or "", at, subroot, root, tuple(p + top)) for at, p in zip(trees[group], proofs)]
    assert sorted((r["lang"] or "", r["leaf"], r["subroot"], r["root"], tuple(r["proof"])) for r in got) == \
        sorted(expected)
    assert all(r["folded"] == root != r["forged"] for r in got)


def test_empty_table(spark):
    none = spark.createDataFrame([], "id bigint, lang string, leaf string")
    assert m.manifest(none, "lang", "id", "leaf").count() == 0
