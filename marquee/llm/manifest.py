"""A manifest of a table as a Merkle tree: one digest stands for all rows, and
every row has a witness that proves it is one of them.

Rows are appended in order to a tree for each group, in aligned blocks that
tasks grow apart from each other.  A row joins a run of neighbours.  A complete
run becomes a node above, and its members extend the witnesses of all rows
below them by the digests of their siblings.  The roots of the blocks are
appended to further blocks in the same way, and so are the groups' own roots.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.steps import written

#: Nodes in a run, and levels of runs in a block.
RUN, LEVELS = 8, 3
BLOCK = RUN ** LEVELS

_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])
_WITNESS = "array<struct<before: string, after: string>>"


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its
    text, or ``-`` if null, so that no two rows are written alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
        for t in texts]), 256)


class _OpenTree:
    """The incomplete runs of a block, each node with the witnesses of the rows
    below it."""

    def __init__(self, levels: int):
        self.runs = [[] for _ in range(levels + 1)]

    def append(self, node: str, witnesses: list[list], level: int = 0) -> None:
        run = self.runs[level]
        run.append((node, witnesses))
        if len(run) == RUN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.runs[level] = self.runs[level], []
        nodes = [node for node, _ in run]
        for i, (_, witnesses) in enumerate(run):
            step = ("".join(nodes[:i]), "".join(nodes[i + 1:]))
            for witness in witnesses:
                witness.append(step)
        self.append(hashlib.sha256("".join(nodes).encode()).hexdigest(),
                    [w for _, witnesses in run for w in witnesses], level + 1)

    def root(self) -> str:
        for level, run in enumerate(self.runs[:-1]):
            if run:
                self._complete(level)
        return self.runs[-1][0][0]


def _levels(size: int) -> int:
    """Levels that a block of a tree with ``size`` nodes grows."""
    levels = 0
    while levels < LEVELS and RUN ** levels < size:
        levels += 1
    return levels


def _append(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node's witness within its block; the last one has the block's
    ``top``.  Nodes come in order, so at most one block is held."""
    held = []
    for batch in batches:
        start = 0
        places, sizes = (batch.column(name).to_pylist() for name in ("place", "size"))
        for i, (place, size) in enumerate(zip(places, sizes)):
            if (place + 1) % BLOCK and place + 1 < size:
                continue
            held.append(batch.slice(start, i + 1 - start))
            start = i + 1
            block = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held = []
            witnesses, tree = [[] for _ in range(block.num_rows)], _OpenTree(_levels(size))
            for node, witness in zip(block.column("node").to_pylist(), witnesses):
                tree.append(node, [witness])
            top = tree.root()
            yield pa.RecordBatch.from_arrays(
                [*block.columns, pa.array(witnesses, pa.list_(_STEP)),
                 pa.array([None] * (block.num_rows - 1) + [top], pa.string())],
                names=[*block.schema.names, "witness", "top"])
        if start < batch.num_rows:
            held.append(batch.slice(start))


def _placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with their ``place`` in their tree and its ``size``.  Tasks
    number sorted ranges of their own, which the ranges' sizes then link."""
    ranged = written(nodes.repartitionByRange("tree", *order)
                          .sortWithinPartitions("tree", *order)
                          .withColumn("at", F.monotonically_increasing_id()), "nodes")
    ranged = ranged.withColumn("range", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("tree", "range").agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("n")).select(
        "tree", "range", F.sum("n").over(tree).alias("size"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return ranged.join(ranges, ["tree", "range"]).withColumn(
        "place", F.col("at") + F.col("shift")).drop("at", "range", "shift")


def _grown(nodes: DataFrame) -> DataFrame:
    """``nodes`` (tree, place, size, node and others) with their ``witness`` and
    the ``top`` of their tree."""
    layers = []
    while True:
        placed = nodes.withColumn("block", F.floor(F.col("place") / BLOCK))
        fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in placed.schema)
        layers.append(written(
            placed.repartition("tree", "block").sortWithinPartitions("tree", "place")
                  .mapInArrow(_append, f"{fields}, witness {_WITNESS}, top string"),
            "witnesses"))
        nodes = layers[-1].where(F.col("top").isNotNull()).select(
            "tree", F.col("block").alias("place"),
            F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("node"))
        if nodes.where("size > 1").isEmpty():
            break
    above = nodes.select("tree", F.col("place").alias("block"), F.col("node").alias("top"),
                         F.array().cast(_WITNESS).alias("further"))
    for layer in reversed(layers):
        whole = layer.drop("top").join(above, ["tree", "block"]).withColumn(
            "witness", F.concat("witness", "further")).drop("further", "block")
        above = whole.select("tree", F.col("place").alias("block"), "top",
                             F.col("witness").alias("further"))
    return whole


def merkle_manifest(rows: DataFrame) -> DataFrame:
    """``rows`` (id, group, leaf and others) with their ``witness`` and the
    digests ``subroot`` of their group and ``root`` of all.

    In each group rows are ordered by id, then by leaf; groups are ordered by
    name, null first.  A witness lists, from the bottom up, the digests
    ``before`` and ``after`` the row's own node in its run.  Repeated rows are
    leaves of their own.  Nulls are allowed in id and group, not in leaf.  Other
    columns must not be called tree, place, size, node, block, at, range,
    first, shift, witness, further or top.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit(""))
    # sorting reads its input twice, which would digest every row twice
    leaves = _grown(_placed(written(rows, "leaves").withColumns({"tree": tree, "node": F.col("leaf")}),
                            ["id", "leaf"])).withColumnRenamed("top", "subroot")
    groups = leaves.where("place = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("subroot").alias("node"))
    roots = _grown(_placed(groups, ["name"])).select(
        F.col("name").alias("tree"), F.col("witness").alias("further"),
        F.col("top").alias("root"))
    return leaves.join(roots, "tree").withColumn(
        "witness", F.concat("witness", "further")).select(
        *rows.columns, "witness", "subroot", "root")


def folded(leaf: str | Column, witness: str | Column = "witness") -> Column:
    """The root that ``leaf`` and its witness lead to."""
    return F.aggregate(witness, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda node, step: F.sha2(F.concat(step["before"], node,
                                                          step["after"]), 256))


def document_manifest(spark, sf_dir: str) -> DataFrame:
    """The manifest of all documents, and what it says of a copy in which a third
    of the texts were put into lower case.

    ``proof_sha256`` is the digest of a row's witness.  ``folded_root`` follows
    from the copy's row and the original witness; where it is not ``root``, the
    row is not ``verified``.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")

    def leaf(text: Column) -> Column:
        return row_digest([F.col(c) for c in ("doc_id", "source", "lang", "n_chars")] + [text])

    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    rows = docs.select(
        F.col("doc_id").alias("id"), F.col("lang").alias("group"),
        leaf(F.col("text")).alias("leaf"),
        F.when(changed, leaf(F.translate("text", capitals, capitals.lower())))
         .alias("copied"))
    return merkle_manifest(rows).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", "root",
        F.sha2(F.array_join(F.transform("witness", lambda s: F.concat(
            s["before"], s["after"])), ""), 256).alias("proof_sha256"),
        folded(F.coalesce("copied", "leaf")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
