"""Packing of tokenised documents into training sequences.

Documents are cut into whole windows and a remainder.  Which remainders share
a window is planned on their length histogram alone: all combinations of up
to three lengths that fill a window are enumerated, non-negative least squares
says how often to repeat each so that the histogram is used up, and what
rounding leaves over is packed longest first.  The plan has a few hundred
entries whatever the number of documents; Spark numbers the pieces of each
length and looks their places up in it.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.words import rows
from marquee.operators.steps import written

#: How the byte-level vocabulary splits a text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
         r"|\s+(?!\S)|\s+")
END_OF_TEXT = "<|endoftext|>"

#: Pieces handed over at a time.
BATCH = 2000

#: White space runs whose split depends on more than the next word.
_RUN = re.compile(r" \s|\s ")


class Tokens(dict):
    """Token ids of texts, as little-endian unsigned 32-bit numbers.

    The vocabulary never merges across a single space, so a text's ids are
    those of its space-led words, and frequent words are encoded once.  The
    table of words is emptied when it holds ``limit`` of them.
    """

    def __init__(self, rank_file: str, limit: int = 600_000):
        super().__init__()
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank)
                     for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(
            os.path.basename(rank_file), pat_str=SPLIT, mergeable_ranks=ranks,
            special_tokens={END_OF_TEXT: len(ranks)})
        self.limit = limit

    def encode(self, text: str) -> bytes:
        if END_OF_TEXT in text:
            ids = self.encoding.encode(text, allowed_special="all")
        else:
            ids = self.encoding.encode_ordinary(text)
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(" " + word)
        if len(self) >= self.limit:
            self.clear()
        if len(word) <= 64:
            self[word] = ids
        return ids

    def of(self, text: str) -> bytes:
        if _RUN.search(text):
            return self.encode(text)
        first, *others = text.split(" ")
        return self.encode(first) + b"".join(map(self.__getitem__, others))


def token_pieces(docs: DataFrame, rank_file: str, window: int = 2048,
                 end_id: int = 1, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """(doc_id, start, length, doc_tokens, ids): every document, closed by
    ``end_id``, cut into whole windows and a remainder.  ``ids`` holds the
    piece's token ids as little-endian unsigned 32-bit numbers, which
    ``numpy.frombuffer(ids, "<u4")`` reads."""
    end = np.array([end_id], "<u4").tobytes()
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()),
                        ("length", pa.int64()), ("doc_tokens", pa.int64()),
                        ("ids", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = Tokens(rank_file)

        def pieces() -> Iterator[tuple]:
            for doc, text in rows(batches):
                ids = tokens.of(text or "") + end
                for at in range(0, len(ids), 4 * window):
                    part = ids[at:at + 4 * window]
                    yield doc, at // 4, len(part) // 4, len(ids) // 4, part

        found = pieces()
        while out := list(islice(found, BATCH)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), schema.types)],
                schema=schema)

    return docs.select(F.col(id_column).cast("long"), text_column).mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises |a x - b|, by the active-set method: let the
    most promising variable in, solve for those inside, and step back to the
    boundary whenever one of them would turn negative."""
    gram, target = a.T @ a, a.T @ b
    x = np.zeros(a.shape[1])
    inside = np.zeros(len(x), bool)
    tolerance = 1e-9 * max(1.0, np.abs(target).max(initial=0))
    for _ in range(3 * len(x)):
        slope = np.where(inside, -np.inf, target - gram @ x)
        if not len(x) or slope.max() <= tolerance:
            break
        inside[slope.argmax()] = True
        while True:
            at = np.flatnonzero(inside)
            best = np.linalg.lstsq(gram[np.ix_(at, at)], target[at], rcond=None)[0]
            if (best > 0).all():
                x[:] = 0
                x[at] = best
                break
            low = best <= 0
            step = np.min(x[at][low] / np.maximum(x[at][low] - best[low], 1e-300))
            x[at] += step * (best - x[at])
            inside[at[low & (x[at] <= tolerance)]] = False
            x[~inside] = 0
            if not inside.any():
                break
    return x


def packing_plan(counts: dict[int, int], size: int) -> list[tuple[tuple, int]]:
    """(lengths that share a window, how often) for a histogram of lengths
    between 1 and ``size``; uses up every count."""
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    present = np.flatnonzero(left).tolist()
    have = set(present)
    fills = [(size,)] if size in have else []
    fills += [(a, size - a) for a in present if a >= size - a and size - a in have]
    fills += [(a, b, size - a - b) for a in present for b in present
              if a >= b >= size - a - b > 0 and size - a - b in have]
    plan = []
    if fills:
        use = np.zeros((size + 1, len(fills)))
        for k, lengths in enumerate(fills):
            np.add.at(use[:, k], list(lengths), 1)
        repeats = non_negative_least_squares(use, left / left.sum()) * left.sum()
        for k in np.argsort(-repeats, kind="stable").tolist():
            needs = use[:, k].astype(np.int64)
            most = (left[needs > 0] // needs[needs > 0]).min()
            if n := int(min(round(repeats[k]), most)):
                left -= n * needs
                plan.append((fills[k], n))
    while left.any():
        # the longest piece left, then whatever still fits, longest first
        lengths, room, rest = [], size, left.copy()
        for length in reversed(present):
            n = int(min(rest[length], room // length))
            lengths += [length] * n
            room -= n * length
        needs = np.bincount(lengths, minlength=size + 1)
        n = int((left[needs > 0] // needs[needs > 0]).min())
        left -= n * needs
        plan.append((tuple(lengths), n))
    return plan


def pack(pieces: DataFrame, window: int = 2048, grain: int = 16) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` added: no sequence holds
    more than ``window`` tokens, and offsets leave no gap.

    Pieces of up to eight times ``grain`` tokens are planned by their exact
    length and longer ones in steps of ``grain``, so a sequence is filled up to
    a few tokens per long piece.  Repeated pieces are packed each.
    """
    spark = pieces.sparkSession
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = F.least(F.ceil(F.col("length") / grain) * grain, F.lit(window))
    binned = written(
        pieces.withColumn("bin", F.when(F.col("length") <= 8 * grain, F.col("length"))
                                  .otherwise(steps))
              .withColumn("salt", F.pmod(F.xxhash64("doc_id", "start"),
                                         F.lit(salts)))
              .withColumn("piece", F.monotonically_increasing_id()), "pieces")
    parts = binned.groupBy("bin", "salt").agg(F.count(F.lit(1)).alias("n"))
    histogram = {r["bin"]: r["n"] for r in
                 parts.groupBy("bin").agg(F.sum("n").alias("n")).collect()}
    used, sequence, places = dict.fromkeys(histogram, 0), 0, [(0, 0, 0, 0, 0, 1)]
    for lengths, n in packing_plan(histogram, window):
        slot = 0
        for length, copies in Counter(lengths).items():
            low, used[length] = used[length], used[length] + n * copies
            places.append((length, low, used[length], sequence, slot, copies))
            slot += copies
        sequence += n
    plan = spark.createDataFrame(places, "bin long, low long, high long, "
                                         "sequence long, slot long, copies long")
    before = parts.withColumn("before", F.sum("n").over(
        Window.partitionBy("bin").orderBy("salt")) - F.col("n")).drop("n")
    # token ids stay behind until every piece has its place
    ranked = binned.select("piece", "bin", "salt", "length", F.row_number().over(
        Window.partitionBy("bin", "salt").orderBy("doc_id", "start", "piece"))
        .alias("rank"))
    numbered = ranked.join(before, ["bin", "salt"]).withColumn(
        "number", F.col("before") + F.col("rank") - 1)
    # the plan's size depends on the window only, never on the documents
    placed = numbered.join(F.broadcast(plan), "bin").where(
        (F.col("number") >= F.col("low")) & (F.col("number") < F.col("high")))
    at = F.col("number") - F.col("low")
    placed = placed.withColumns({
        "sequence_id": F.col("sequence") + F.floor(at / F.col("copies")),
        "slot": F.col("slot") + at % F.col("copies")})
    ahead = Window.partitionBy("sequence_id").orderBy("slot")
    found = placed.select("piece", "sequence_id", (
        F.sum("length").over(ahead) - F.col("length")).alias("offset"))
    return binned.join(found, "piece").select(*pieces.columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, rank_file: str,
                   window: int = 2048) -> DataFrame:
    """Tokenise ``docs`` and pack them: one row per piece, with its token ids
    and its place.  Null texts count as empty and leave only the closing id,
    repeated rows are packed each."""
    return pack(token_pieces(docs, rank_file, window), window)


def byte_vocabulary() -> str:
    """The byte-level rank file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark, sf_dir: str) -> DataFrame:
    """Every document's pieces, with a checksum of their token ids, and their
    places in sequences of at most 2048 tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack(token_pieces(docs, byte_vocabulary()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"))
