"""Compression of vectors to a few bytes by codebooks for their parts.

A vector is cut into parts, and each part is replaced by the index of the
nearest entry in the codebook of its position.  Entries start as the parts of
the first vectors and move to the mean of the parts they stand for.

Parts that begin alike share most of the work.  The distinct parts of a batch,
in lexicographic order, are the leaves of a trie over their components.  The
trie is walked depth first, and the distances from a prefix to all entries are
carried down to every part that goes on from it.  Everything is counted in
integers, so results do not depend on how rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.skew import hot_keys, salted_join
from marquee.operators.steps import written

#: Components are stored as multiples of 1 / SCALE, at most LARGEST of them.
SCALE, LARGEST = 256, 1 << 26
#: Leaves below a node of the trie that are handled as one array.
SUBTREE = 4096


@dataclass(frozen=True)
class Codebooks:
    """For each part its bounds in the vector, and its entries as rows."""

    bounds: list[tuple[int, int]]
    entries: list[np.ndarray]

    def digest(self) -> str:
        """SHA-256 of all components in order, in decimal, joined by commas."""
        numbers = np.concatenate([e.ravel() for e in self.entries])
        return hashlib.sha256(",".join(map(str, numbers.tolist())).encode()).hexdigest()


def _integers(vectors: pa.Array) -> np.ndarray:
    """The stored components, a row per vector of equal length."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    scaled = np.clip(np.floor(values * SCALE), -LARGEST, LARGEST)
    return scaled.astype(np.int64).reshape(len(vectors), -1)


def _walk(leaves: np.ndarray, entries: np.ndarray, depth: int,
          carried: np.ndarray) -> Iterator[np.ndarray]:
    """Distances of the sorted ``leaves``, which share their first ``depth``
    components, to all entries; ``carried`` is their sum over that prefix."""
    if depth == leaves.shape[1]:
        yield np.broadcast_to(carried, (len(leaves), len(entries)))
        return
    if len(leaves) > SUBTREE:
        steps = np.flatnonzero(np.diff(leaves[:, depth])) + 1
        for branch in np.split(leaves, steps):
            further = carried + (branch[0, depth] - entries[:, depth]) ** 2
            yield from _walk(branch, entries, depth + 1, further)
        return
    # a small subtree: each level once for all its prefixes
    distances, node = carried[None, :], np.zeros(len(leaves), np.int64)
    new = np.zeros(len(leaves), bool)
    new[:1] = True
    for level in range(depth, leaves.shape[1]):
        new[1:] |= leaves[1:, level] != leaves[:-1, level]
        first = np.flatnonzero(new)
        distances = distances[node[first]] + (
            leaves[first, level, None] - entries[:, level]) ** 2
        node = np.cumsum(new) - 1
    yield distances[node]


def _nearest(parts: np.ndarray, entries: np.ndarray):
    """The distinct parts, how each row maps to them, and for each its nearest
    entry (the lower index on ties) and squared distance."""
    distinct, row = np.unique(parts, axis=0, return_inverse=True)
    code, error = [], []
    for distances in _walk(distinct, entries, 0, np.zeros(len(entries), np.int64)):
        code.append(distances.argmin(axis=1))
        error.append(distances.min(axis=1))
    return distinct, row.ravel(), np.concatenate(code), np.concatenate(error)


def _sums(books: Codebooks):
    """Sum and count of the parts that each entry is nearest to."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(e), e.shape[1] + 1), np.int64) for e in books.entries]
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _integers(batch.column(0))
            for (low, high), entries, total in zip(books.bounds, books.entries, totals):
                distinct, row, code, _ = _nearest(vectors[:, low:high], entries)
                times = np.bincount(row, minlength=len(distinct))[:, None]
                np.add.at(total, code, np.hstack([distinct * times, times]))
        flat = np.concatenate([t.ravel() for t in totals])
        at = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(flat[at])],
                                         names=["at", "total"])

    return summed


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> Column:
    """Whether a vector is there and holds finite numbers only."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) != F.lit(float("inf"))))
    return F.coalesce(F.col(column).isNotNull() & (F.size(column) > 0) & finite, F.lit(False))


def fit_codebooks(vectors: DataFrame, parts: int = 16, size: int = 64,
                  rounds: int = 2) -> Codebooks:
    """Codebooks for ``vectors`` (id, vector), all of one length.

    They start from the ``size`` vectors of least id.  In each round every part
    of every vector is assigned, and each entry used becomes the mean, rounded
    down, of its parts.  Only sums reach the driver: one row per component.
    """
    first = vectors.orderBy("id", F.col("vector")).limit(size).select("vector").toArrow()
    if not first.num_rows:
        return Codebooks([], [])
    start = _integers(first["vector"].combine_chunks())
    edges = [k * start.shape[1] // parts for k in range(parts + 1)]
    bounds = list(zip(edges, edges[1:]))
    books = Codebooks(bounds, [start[:, a:b] for a, b in bounds])
    for _ in range(rounds):
        found = (vectors.select("vector").mapInArrow(_sums(books), "at long, total long")
                        .groupBy("at").agg(F.sum("total").alias("total")).toArrow())
        flat = np.zeros(sum(len(e) * (e.shape[1] + 1) for e in books.entries), np.int64)
        flat[found["at"].to_numpy()] = found["total"].to_numpy()
        moved, start = [], 0
        for entries in books.entries:
            end = start + len(entries) * (entries.shape[1] + 1)
            total = flat[start:end].reshape(len(entries), -1)
            count, start = total[:, -1:], end
            moved.append(np.where(count > 0, total[:, :-1] // np.maximum(count, 1), entries))
        books = Codebooks(bounds, moved)
    return books


def encoded(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``vectors`` (id, vector and others) with ``code``, one byte per part, in
    place of the vector, and the squared distance ``error`` to what it stands for."""
    others = [c for c in vectors.columns if c != "vector"]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _integers(batch.column(0))
            codes = np.zeros((len(rows), len(books.entries)), np.uint8)
            errors = np.zeros(len(rows), np.int64)
            for k, ((low, high), entries) in enumerate(zip(books.bounds, books.entries)):
                _, row, code, error = _nearest(rows[:, low:high], entries)
                codes[:, k] = code[row]
                errors += error[row]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array(errors)], names=[*others, "code", "error"])

    kept = vectors.select("vector", *others)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema[1:])
    return kept.mapInArrow(coded, f"{fields}, code binary, error long")


def compressed_vectors(data: DataFrame, id_column: str = "vec_id",
                       vector_column: str = "embedding", label_column: str = "label",
                       parts: int = 16, size: int = 64,
                       rounds: int = 2) -> tuple[DataFrame, Codebooks]:
    """(id, label, code, error) for every usable vector, and the codebooks.

    Vectors that are null, empty or hold a null, a NaN or an infinity are left
    out, and so are those of another length than the vector of least id.
    Components beyond 2**18 count as 2**18.  A length that ``parts`` does not
    divide gives parts that differ by one component.  Repeated rows are coded
    alike.
    """
    if size > 256:
        raise ValueError("a code is one byte, so a codebook has 256 entries at most")
    vectors = data.where(usable_vectors(data, vector_column)).select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector"),
        F.col(label_column).alias("label"))
    least = vectors.orderBy("id", "vector").select(F.size("vector")).first()
    if least is not None:
        vectors = vectors.where(F.size("vector") == least[0])
    books = fit_codebooks(vectors, parts, size, rounds)
    return encoded(vectors, books), books


def vector_codes(spark, sf_dir: str) -> DataFrame:
    """The codes of all vectors in hex, with the error of each and of all that
    share its label."""
    coded, books = compressed_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    # nulls have a key of their own, which no label's text can equal
    keyed = written(coded.withColumn("key", F.coalesce(F.concat(
        F.lit("="), F.col("label").cast("string")), F.lit(""))), "codes")
    totals = keyed.groupBy("key").agg(F.sum("error").alias("label_error"))
    return salted_join(keyed, totals, "key", hot=hot_keys(keyed, "key")).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error",
        "label_error", F.lit(books.digest() if books.entries else None).alias(
            "codebooks_sha256"))
