"""Near-duplicate vectors by an epsilon grid order join.

Vectors of length one are linked at a cosine of at least ``s``, that is within
``epsilon = sqrt(2 - 2 s)`` of each other.  They are sorted by the cells of a
grid with that spacing, laid over their leading principal dimensions, and cut
into blocks of neighbours.  Two blocks are compared only if the boxes around
them come within epsilon; inside a comparison both sequences are halved and
distant halves skipped again.  What is left is compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.components import component_labels
from marquee.operators.steps import written

#: Vectors in a block, and in a piece that is compared without halving.
BLOCK, PIECE = 512, 128


def _unit(batch: pa.RecordBatch, column: int) -> np.ndarray:
    values = batch.column(column).flatten().to_numpy(zero_copy_only=False)
    x = values.astype(np.float64).reshape(batch.num_rows, -1)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame, dimensions: int,
                   max_rows: int = 5_000) -> np.ndarray:
    """Leading principal axes, from at most ``max_rows`` vectors chosen by
    hash.  They decide how much is skipped, never what is linked."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(max_rows).select("vector")
    table = sample.toArrow().combine_chunks()
    if not table.num_rows:
        return np.zeros((0, 0))
    x = _unit(table.to_batches()[0], 0)
    return np.linalg.svd(x - x.mean(axis=0), full_matrices=False)[2][:dimensions].T


def _cells(axes: np.ndarray, epsilon: float):
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            at = _unit(batch, 2) @ axes
            cells = np.floor(at / epsilon).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cells.tolist(), pa.list_(pa.int32()))],
                names=[*batch.schema.names, "cells"])

    return placed


def _blocks(axes: np.ndarray):
    schema = pa.schema([("label", pa.string()), ("block", pa.int64()),
                        ("ids", pa.list_(pa.int64())), ("copies", pa.list_(pa.int64())),
                        ("vectors", pa.binary()), ("low", pa.list_(pa.float64())),
                        ("high", pa.list_(pa.float64()))])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, labels = _unit(batch, 2), np.array(batch.column(3).to_pylist())
            ids, copies = (batch.column(k).to_numpy() for k in (0, 1))
            ends = np.flatnonzero(labels[1:] != labels[:-1]) + 1
            out = []
            for a, b in zip([0, *ends], [*ends, len(x)]):
                for at in range(a, b, BLOCK):
                    part = slice(at, min(b, at + BLOCK))
                    box = x[part] @ axes
                    out.append({"label": labels[at], "block": ids[at],
                                "ids": ids[part], "copies": copies[part],
                                "vectors": x[part].tobytes(),
                                "low": box.min(axis=0), "high": box.max(axis=0)})
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    return cut


class _Comparison:
    """Links between two blocks, or inside one."""

    def __init__(self, x: np.ndarray, y: np.ndarray, axes: np.ndarray,
                 similarity: float, same: bool):
        self.x, self.y, self.same = x, y, same
        self.at_x, self.at_y = x @ axes, y @ axes
        self.similarity = similarity
        self.reach = 2 - 2 * similarity + 1e-9
        self.links = np.zeros((len(x), len(y)), bool)
        self.join(0, len(x), 0, len(y))
        if same:
            np.fill_diagonal(self.links, False)

    def join(self, a: int, b: int, c: int, d: int) -> None:
        if self.same and d <= a:
            return
        p, q = self.at_x[a:b], self.at_y[c:d]
        gap = np.maximum(0, np.maximum(p.min(axis=0) - q.max(axis=0),
                                       q.min(axis=0) - p.max(axis=0)))
        if (gap * gap).sum() > self.reach:
            return
        if max(b - a, d - c) > PIECE:
            if b - a >= d - c:
                middle = (a + b) // 2
                self.join(a, middle, c, d)
                self.join(middle, b, c, d)
            else:
                middle = (c + d) // 2
                self.join(a, b, c, middle)
                self.join(a, b, middle, d)
            return
        found = self.x[a:b] @ self.y[c:d].T >= self.similarity
        self.links[a:b, c:d] |= found
        if self.same:
            self.links[c:d, a:b] |= found.T


def _compare(axes: np.ndarray, similarity: float):
    def least(links: np.ndarray, ids: np.ndarray, others: np.ndarray):
        """The least id that each row and column reaches over the links."""
        far = np.iinfo(np.int64).max
        while True:
            new = np.minimum(ids, np.where(links, others, far).min(axis=1))
            back = np.minimum(others, np.where(links, new[:, None], far).min(axis=0))
            if (new == ids).all() and (back == others).all():
                return ids, others
            ids, others = new, back

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, copies, x, ids_y, copies_y, y = (
                    c[row].as_py() for c in batch.columns)
                ids, copies, ids_y, copies_y = (
                    np.array(v, np.int64) for v in (ids, copies, ids_y, copies_y))
                same = ids[0] == ids_y[0]
                links = _Comparison(np.frombuffer(x).reshape(len(ids), -1),
                                    np.frombuffer(y).reshape(len(ids_y), -1),
                                    axes, similarity, same).links
                root, root_y = least(links, ids, ids_y)
                found = [(ids, links @ copies_y, root)]
                if not same:
                    found.append((ids_y, copies @ links, root_y))
                out = [np.concatenate(c) for c in zip(*found)]
                hit = out[1] > 0
                yield pa.RecordBatch.from_arrays([pa.array(c[hit]) for c in out],
                                                 names=["id", "links", "root"])

    return compared


def linked_vectors(vectors: DataFrame, similarity: float = 0.98,
                   dimensions: int = 8, id_column: str = "vec_id",
                   vector_column: str = "embedding",
                   label_column: str = "label") -> DataFrame:
    """(id, n_links, component_id) for every row: the number of other vectors
    of equal label at ``similarity`` or more, and the least id reachable.

    Vectors that are null, zero, or hold null or non-finite components, and
    those without label, link with nothing; so do vectors of different length.
    Equal vectors are compared once and counted each, so a large group of
    copies costs no more than one vector.  Ids are unique; rows repeated whole
    count as vectors of their own.
    """
    axis = F.col("vector")
    finite = F.forall(axis, lambda v: v.isNotNull() & ~F.isnan(v)
                      & (F.abs(v) < float("inf")))
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<double>").alias("vector"),
        F.concat_ws(" ", F.col(label_column).cast("string"),
                    F.size(vector_column).cast("string")).alias("label"),
        F.col(label_column).isNotNull().alias("labelled"))
    usable = rows.where(F.col("labelled") & F.col("id").isNotNull() & finite
                        & F.exists(axis, lambda v: v != 0))
    members = written(usable.select("id", "label", "vector",
                                    F.xxhash64("label", "vector").alias("same")),
                      "vectors")
    distinct = written(members.groupBy("same", "label", "vector").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
        .select("id", "copies", "vector", "label", "same"), "distinct")
    epsilon = math.sqrt(2 - 2 * similarity)
    found = [_linked(distinct.where(F.size("vector") == n), n, dimensions,
                     similarity, epsilon)
             for n, in distinct.select(F.size("vector")).distinct().collect()]
    if not found:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"))
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    links = written(links, "links")
    labels = component_labels(links.select(F.col("id").alias("src"),
                                           F.col("root").alias("dst")))
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    known = (distinct.select("id", "copies", "same").join(counted, "id", "left")
                     .join(labels.withColumnRenamed("node", "id"), "id", "left")
                     .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
                             .alias("n_links"),
                             F.coalesce("component", "id").alias("component_id")))
    linked = members.select("id", "same").distinct().join(known, "same").select(
        F.col("id").alias("of"), "n_links", "component_id")
    return rows.join(linked, F.col("id") == F.col("of"), "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))


def _linked(vectors: DataFrame, size: int, dimensions: int, similarity: float,
            epsilon: float) -> DataFrame:
    """(id, links, root) of vectors of one length, from each pair of blocks."""
    axes = principal_axes(vectors, min(dimensions, size))
    columns = "id long, copies long, vector array<double>, label string"
    ordered = (vectors.select("id", "copies", "vector", "label")
                      .mapInArrow(_cells(axes, epsilon), f"{columns}, cells array<int>")
                      .repartitionByRange("label", "cells", "id")
                      .sortWithinPartitions("label", "cells", "id"))
    blocks = written(ordered.select("id", "copies", "vector", "label").mapInArrow(
        _blocks(axes), "label string, block long, ids array<long>, "
        "copies array<long>, vectors binary, low array<double>, high array<double>"),
        "blocks")
    boxes = blocks.select("label", "block", "low", "high")

    def cells(margin: float):
        return F.explode(F.sequence(
            F.floor((F.col("low")[0] - margin) / epsilon),
            F.floor((F.col("high")[0] + margin) / epsilon)))

    left = boxes.withColumn("cell", cells(0.0))
    right = boxes.withColumn("cell", cells(epsilon)).withColumnsRenamed(
        {"block": "other", "low": "other_low", "high": "other_high"})
    gaps = F.zip_with(
        F.zip_with("low", "other_high", lambda a, b: a - b),
        F.zip_with("other_low", "high", lambda a, b: a - b),
        lambda a, b: F.pow(F.greatest(a, b, F.lit(0.0)), F.lit(2)))
    apart = F.aggregate(gaps, F.lit(0.0), lambda a, b: a + b)
    pairs = (left.join(right, ["label", "cell"])
                 .where((F.col("block") <= F.col("other"))
                        & (apart <= epsilon * epsilon + 1e-9))
                 .select("block", "other").distinct())
    content = blocks.select("block", "ids", "copies", "vectors")
    partner = content.toDF("other", "ids_y", "copies_y", "vectors_y")
    return (pairs.join(content, "block").join(partner, "other")
                 .select("ids", "copies", "vectors", "ids_y", "copies_y", "vectors_y")
                 .mapInArrow(_compare(axes, similarity),
                             "id long, links long, root long"))


def vector_components(spark, sf_dir: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.98 or more."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    found = linked_vectors(vectors)
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id",
                        (F.col("id") == F.col("component_id")).alias("kept"))
