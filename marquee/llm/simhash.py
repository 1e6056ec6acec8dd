"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits, each the majority vote of the hashes of
its word shingles.  Documents whose fingerprints differ in few bits are linked.

Links are found without comparing all fingerprints.  With a largest distance
of ``d`` the fingerprint is cut into ``d // 2 + 1`` segments, so that one
segment of two linked fingerprints differs in at most one bit.  Each
fingerprint is indexed under every segment with one bit left out; linked
fingerprints meet under at least one such signature and are then compared
whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import text_bytes
from marquee.operators.components import HUB, component_labels
from marquee.operators.skew import hot_keys, salted_join
from marquee.operators.steps import written

BITS = 64
#: Fingerprints under one signature that are compared in one piece.
TILE = 1024

_OFFSETS = np.arange(8, dtype=np.int64) * 256
_BIT_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1,
                             bitorder="little").astype(np.int64)


def simhash(text: bytes | None, shingle: int = 3) -> int:
    """Fingerprint of one text as an unsigned number; 0 without words.

    Only A-Z are lower-cased.  A text of fewer words than a shingle has one
    shingle, the whole sequence; repeated shingles vote each time.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    n = len(words) - width + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], 42)
         for a, b in zip(starts[:n].tolist(), ends[width - 1:].tolist())),
        np.uint64, n)
    votes = np.zeros((8, 256), np.int64)
    for at in range(0, n, 1 << 16):
        octets = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.bincount((octets + _OFFSETS).ravel(),
                             minlength=2048).reshape(8, 256)
    ones = 2 * (votes @ _BIT_OF_BYTE).ravel() > n
    return int(np.packbits(ones, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id",
                 text_column: str = "text", shingle: int = 3) -> DataFrame:
    """(id, text_key, simhash) of every row; ``text_key`` tells texts apart
    that share an id."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((simhash(x.as_py(), shingle)
                                 for x in batch.column(2)), np.uint64,
                                batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found.view(np.int64))],
                names=["id", "text_key", "simhash"])

    source = docs.select(F.col(id_column).cast("long").alias("id"),
                         F.xxhash64(text_column).alias("text_key"),
                         text_bytes(text_column).alias("text"))
    return source.mapInArrow(hashed, "id long, text_key long, simhash long")


def _forest(keys: np.ndarray, prints: np.ndarray,
            distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows of equal key, without those that only close a
    cycle: few enough to pass on even when all of a group are alike."""
    label = np.arange(len(keys))
    near = np.arange(len(keys) - 1)
    found = []
    shift = 1
    while len(near):
        near = near[near + shift < len(keys)]
        near = near[keys[near] == keys[near + shift]]
        alike = near[np.bitwise_count(prints[near] ^ prints[near + shift])
                     <= distance]
        alike = alike[label[alike] != label[alike + shift]]
        if len(alike):
            found.append((prints[alike], prints[alike + shift]))
            while True:
                low = np.minimum(label[alike], label[alike + shift])
                before = label.copy()
                np.minimum.at(label, before[alike], low)
                np.minimum.at(label, before[alike + shift], low)
                label = label[label]
                if (label == before).all():
                    break
        shift += 1
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    a, b = zip(*found)
    return np.concatenate(a), np.concatenate(b)


def _compare(distance: int):
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = np.empty(0, np.int64)
        prints = np.empty(0, np.uint64)

        def links(n: int) -> pa.RecordBatch:
            a, b = _forest(keys[:n], prints[:n], distance)
            return pa.RecordBatch.from_arrays(
                [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))],
                names=["src", "dst"])

        for batch in batches:
            keys = np.concatenate((keys, batch.column(0).to_numpy()))
            prints = np.concatenate(
                (prints, batch.column(1).to_numpy().view(np.uint64)))
            if not len(keys):
                continue
            # the last group may go on in the next batch
            whole = int(np.searchsorted(keys, keys[-1]))
            yield links(whole)
            keys, prints = keys[whole:], prints[whole:]
        if len(keys):
            yield links(len(keys))

    return compared


def similar_fingerprints(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Edges (src, dst) that connect all fingerprints (column ``simhash``,
    distinct) linked directly or through others at ``distance`` bits or
    fewer.

    A signature shared by more than ``TILE`` fingerprints is cut into tiles
    and each pair of tiles compared by its own task, so that no task holds an
    unbounded group and no link is missed.
    """
    segments = distance // 2 + 1
    width = -(-BITS // segments)
    one = F.lit(1).cast("long")

    def mask(segment: int) -> int:
        low, high = segment * width, min(BITS, (segment + 1) * width)
        value = ((1 << high) - 1) ^ ((1 << low) - 1)
        return value - (1 << 64) if value >> 63 else value

    masks = F.array(*[F.lit(mask(s)).cast("long") for s in range(segments)])
    bit = F.col("bit")
    # few distinct fingerprints fit one partition, but each becomes 64 rows
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # dealt by an expression: rows dealt by the column itself would stay as they are
    index = written(
        prints.repartition(tasks, F.xxhash64("simhash")).select(
            "simhash", F.explode(F.sequence(F.lit(0), F.lit(BITS - 1))).alias("bit"))
        .select(F.xxhash64(
            bit, F.col("simhash")
            .bitwiseAND(F.element_at(masks, (bit / width).cast("int") + 1))
            .bitwiseAND(F.bitwise_not(F.call_function("shiftleft", one, bit))))
            .alias("signature"), "simhash"), "signatures")
    crowded = (index.groupBy("signature").agg(F.count(F.lit(1)).alias("n"))
                    .where(F.col("n") > TILE)
                    .select("signature", F.ceil(F.col("n") / TILE).alias("tiles")))
    tile = F.pmod(F.xxhash64("simhash"), F.col("tiles"))
    other = F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)
    tiled = (index.join(crowded, "signature")
                  .withColumn("tile", tile).withColumn("other", F.explode(other))
                  .select(F.xxhash64("signature", F.least("tile", "other"),
                                     F.greatest("tile", "other"))
                          .alias("signature"), "simhash"))
    plain = index.join(crowded, "signature", "left_anti")
    groups = plain.unionByName(tiled)
    return (groups.repartition("signature")
                  .sortWithinPartitions("signature")
                  .mapInArrow(_compare(distance), "src long, dst long")
                  .distinct())


def simhash_groups(docs: DataFrame, id_column: str = "doc_id",
                   text_column: str = "text", shingle: int = 3,
                   distance: int = 3) -> DataFrame:
    """One row (id, text_key, simhash, component_id) per row of ``docs``.

    ``component_id`` is the smallest id reachable over links, a row's own id
    when it is linked with nothing.  Null and empty texts have fingerprint 0
    and are linked like others.  A null id takes part but never names a
    component unless the component has no other; repeated rows are each
    returned.
    """
    prints = written(fingerprints(docs, id_column, text_column, shingle),
                     "fingerprints")
    nodes = prints.groupBy("simhash").agg(F.min("id").alias("least"))
    labels = component_labels(
        similar_fingerprints(nodes.select("simhash"), distance))
    named = nodes.join(labels.withColumnRenamed("node", "simhash"), "simhash",
                       "left").withColumn(
        "component", F.coalesce("component", "simhash"))
    smallest = named.groupBy("component").agg(F.min("least").alias("component_id"))
    # links of a large group would otherwise meet in one task
    found = salted_join(named, smallest, "component", hot=hot_keys(
        labels, "component", min_rows=HUB)).select("simhash", "component_id")
    return prints.join(found, "simhash").select(
        "id", "text_key", "simhash", "component_id")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id",
                         text_column: str = "text", shingle: int = 3,
                         distance: int = 3) -> DataFrame:
    """``docs`` with one row left of each group of linked documents, the one
    of the smallest id (then of the smallest text hash).  All columns are
    kept as they are."""
    groups = simhash_groups(docs, id_column, text_column, shingle, distance)
    best = groups.groupBy("component_id", F.when(
        F.col("component_id").isNull(), F.col("simhash")).alias("unnamed")).agg(
        F.min(F.struct(F.col("id").isNull(), "id", "text_key")).alias("best"))
    kept = best.select(F.col("best.id").alias("__id"),
                       F.col("best.text_key").alias("__text_key"))
    texts = docs.withColumns({"__doc": F.col(id_column).cast("long"),
                              "__key": F.xxhash64(text_column)})
    matched = texts.join(kept, F.col("__doc").eqNullSafe(F.col("__id"))
                         & (F.col("__key") == F.col("__text_key")), "left_semi")
    # rows repeated whole share id and text; the first of them stays
    return matched.dropDuplicates(["__doc", "__key"]).select(*docs.columns)


def simhash_components(spark, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document: three-word
    shingles, links at three or fewer differing bits."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    groups = simhash_groups(docs)
    return groups.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
        "component_id")
