"""The manifest against a tree that is built in one piece, and altered rows."""

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.made import documents
from tillroll.llm.merkle_manifest import BLOCK, build_manifest, verify_rows


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def framed(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(leaves):
    """Root of a list of digests, and the steps from each leaf to it."""
    steps, members = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = [slice(i, i + 3) for i in range(0, len(leaves), 3)]
        for run in runs:
            for i, below in enumerate(members[run]):
                for leaf in below:
                    steps[leaf].append(("".join(leaves[run][:i]), "".join(leaves[run][i + 1 :])))
        members = [sum(members[run], []) for run in runs]
        leaves = [digest(*leaves[run]) for run in runs]
    return leaves[0], steps


def assert_manifest(rows, found):
    groups = defaultdict(list)
    for row in sorted(rows):
        groups[row[1]].append((row[0], digest(*map(framed, row))))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    built = {name: tree([leaf for _, leaf in groups[name]]) for name in names}
    root, above = tree([built[name][0] for name in names])
    expected = {
        i: (leaf, built[name][0], root, steps + top)
        for name, top in zip(names, above)
        for (i, leaf), steps in zip(groups[name], built[name][1])
    }
    assert {r.doc_id: (r.leaf, r.subroot, r.root, [tuple(step) for step in r.proof]) for r in found.collect()} == expected


def test_manifest_against_whole_trees(spark):
    docs = documents(spark).select("doc_id", "source", "text")
    assert_manifest([tuple(r) for r in docs.collect()], build_manifest(docs, docs.columns))


def test_trees_of_several_blocks(spark):
    rows = [(i, {0: "a", 1: "é", 2: ""}.get(i % 500), str(i)) for i in range(BLOCK + 300)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    assert docs.where("source is null").count() > BLOCK
    assert_manifest(rows, build_manifest(docs, docs.columns))


@pytest.mark.parametrize("rows", [[(1, "a", "x")], [(1, "a", "x"), (2, "a", None)], [(1, "a", "x"), (1, None, "y")]])
def test_lone_leaves_and_groups(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = build_manifest(docs, docs.columns)
    if len({row[0] for row in rows}) == len(rows):
        assert_manifest(rows, found)
    assert len({row.root for row in found.collect()}) == 1


def test_altered_rows_do_not_verify(spark):
    docs = documents(spark).withColumn("seen", F.when(F.col("doc_id") % 3 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text")))
    checked = verify_rows(docs, ["doc_id", "source", "text"], {"text": "seen"}).join(docs.select("doc_id", "text", "seen"), "doc_id")
    assert checked.where(F.col("verified") != F.col("text").eqNullSafe(F.col("seen"))).count() == 0
    assert checked.where("verified").count() > checked.where("not verified").count() > 0
