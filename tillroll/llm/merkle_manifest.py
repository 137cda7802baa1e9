"""Merkle manifest of a table: one root digest, and for every row a proof that it belongs to it.

Every row is a leaf.  Runs of three sibling digests are hashed into their
parent until one digest remains for each group of rows, and the groups'
digests are joined in the same way into the root.  Whoever knows the root
can check a single row with its proof, without the rest of the table.

The trees are swept upwards and back by time-forward processing.  Nodes
are labelled by tree, height and place, and a digest is a message to the
parent's label.  Spark's sorted exchange is the external queue that
delivers the messages: each step takes a block of up to ``BLOCK``
neighbouring nodes, forwards the digest above it to the next step and
never holds more than one block.  The sweep back delivers to every block
the end of its proofs, from the block's top to the root, and the block's
nodes put their own siblings before it.
"""

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.tables import land

#: Sibling digests that are hashed into one parent.
RUN = 3
#: Levels of a tree that one step climbs, and the nodes that a block then has at most.
BLOCK_LEVELS = 7
BLOCK = RUN**BLOCK_LEVELS

PROOF = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each with its length, so that no two rows give the same input."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all sibling digests of a proof in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _placed(leaves: DataFrame, *order: str) -> DataFrame:
    """Leaves with their ``place`` in their tree, in the given order, and the tree's ``total``.

    A tree may span any number of partitions: each row takes its place from
    its partition and the rows of the same tree in the partitions before.
    """
    leaves = land(
        land(leaves, "manifest-leaves")
        .repartitionByRange("tree", *order)
        .sortWithinPartitions("tree", *order)
        .withColumn("at", F.monotonically_increasing_id()),
        "manifest-order",
    ).withColumn("shard", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (
        leaves.groupBy("tree", "shard")
        .agg(F.min("at").alias("first"), F.count("*").alias("rows"))
        .withColumn("skip", F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first"))
        .withColumn("total", F.sum("rows").over(tree))
        .drop("first", "rows")
    )
    return leaves.join(shards, ["tree", "shard"]).withColumn("place", F.col("at") + F.col("skip")).drop("at", "skip", "shard")


def _sweep(digests: list[str], total: int) -> tuple[list[list[list[str]]], str]:
    """The runs of siblings on each level of a block, lowest first, and the digest above them.

    Blocks of a tree with more than one are all climbed to the same height.
    """
    levels = []
    while len(digests) > 1 or (total > BLOCK and len(levels) < BLOCK_LEVELS):
        levels.append([digests[i : i + RUN] for i in range(0, len(digests), RUN)])
        digests = [sha256("".join(run).encode()).hexdigest() for run in levels[-1]]
    return levels, digests[0]


def _block() -> Column:
    return F.floor(F.col("place") / BLOCK)


def _climb(nodes: DataFrame) -> DataFrame:
    """The digests above all blocks, as nodes of the next step."""

    def forward(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        tree, place, total = (x.as_py() for x in key)
        digest = _sweep(block.sort_by("place")["digest"].to_pylist(), total)[1]
        row = {"tree": tree, "place": place, "total": -(-total // BLOCK), "digest": digest}
        return pa.Table.from_pylist([row])

    blocks = nodes.select("tree", "place", "total", "digest").groupBy("tree", _block().alias("block"), "total")
    return blocks.applyInArrow(forward, "tree string, place bigint, total bigint, digest string")


def _steps(nodes: DataFrame) -> list[DataFrame]:
    """The nodes of every step from the leaves to one node for each tree; a lone leaf is its own tree's top."""
    steps, most = [nodes], nodes.agg(F.max("total")).first()[0] or 0
    while most > 1 or len(steps) == 1:
        steps.append(land(_climb(steps[-1]), "manifest-nodes"))
        most = -(-most // BLOCK)
    return steps


def _deliver(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Nodes with their proofs, which continue those of the nodes ``above`` their blocks."""

    def back(block: pa.Table, top: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        levels, _ = _sweep(block["digest"].to_pylist(), block["total"][0].as_py())
        proofs = [[(step["before"], step["after"]) for step in top["proof"][0].as_py()]]
        for runs in reversed(levels):
            proofs = [
                [("".join(run[:i]), "".join(run[i + 1 :])), *proof] for run, proof in zip(runs, proofs) for i in range(len(run))
            ]
        ends = [0]
        for proof in proofs:
            ends.append(ends[-1] + len(proof))
        sides = [pa.array([step[side] for proof in proofs for step in proof], pa.string()) for side in (0, 1)]
        steps = pa.StructArray.from_arrays(sides, ["before", "after"])
        roots = pa.array([top["roots"][0].as_py()] * len(block), pa.list_(pa.string()))
        return block.append_column("proof", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps)).append_column("roots", roots)

    schema = T.StructType([*nodes.schema, T.StructField("proof", PROOF), T.StructField("roots", T.ArrayType(T.StringType()))])
    blocks = nodes.groupBy("tree", _block().alias("block"))
    return blocks.cogroup(above.select("tree", "place", "proof", "roots").groupBy("tree", "place")).applyInArrow(back, schema)


def build_manifest(
    rows: DataFrame,
    columns: list[str],
    id_col: str = "doc_id",
    group_col: str = "source",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Leaf digest over ``columns``, proof, group digest and root of every row.

    Within a group leaves ascend by ``id_col``; groups are ordered by name,
    the missing one first.  Rows without an id come first, and rows that
    repeat an id are ordered by digest.  An empty table has no rows and no
    root.  Texts of any length are hashed where they are read; only digests
    move.

    Columns: ``id_col``, those of ``keep``, ``leaf``, ``subroot``, ``root``
    and ``proof``: for each level the sibling digests before and after.
    """
    # A missing group sorts first and differs from one with an empty name.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(
        tree.alias("tree"),
        F.col(id_col).alias("id"),
        leaf_digest(*[F.col(c) for c in columns]).alias("digest"),
        F.struct(id_col, *keep).alias("row"),
    )
    steps = _steps(_placed(leaves, "id", "digest"))
    groups = steps[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    group_steps = _steps(_placed(groups, "name"))

    found = group_steps[-1].select("tree", "place", F.array().cast(PROOF).alias("proof"), F.array("digest").alias("roots"))
    for nodes in reversed(group_steps):
        found = _deliver(nodes, found)
    found = found.select(
        F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("place"), "proof", F.concat(F.array("digest"), "roots").alias("roots")
    )
    for nodes in reversed(steps):
        found = _deliver(nodes, found)
    return found.select(
        "row.*", F.col("digest").alias("leaf"), F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "proof"
    )


def verify_rows(
    rows: DataFrame,
    columns: list[str],
    received: dict[str, str],
    id_col: str = "doc_id",
    group_col: str = "source",
) -> DataFrame:
    """The manifest of ``rows``, and whether the values received for them still belong to it.

    ``received`` maps hashed columns to the columns that hold their values
    as received; the others are taken as they are.  Adds ``folded_root``,
    the root that the received values lead to, and ``verified``.
    """
    seen = leaf_digest(*[F.col(received.get(c, c)) for c in columns])
    manifest = build_manifest(rows.withColumn("received_leaf", seen), columns, id_col, group_col, ("received_leaf",))
    folded = fold_proof(F.col("received_leaf"), F.col("proof"))
    return manifest.withColumn("folded_root", folded).withColumn("verified", F.col("folded_root") == F.col("root"))
