"""Removal of passages that repeat earlier documents, by Relative
Lempel-Ziv parsing.

Every document is factored against the documents of smaller ids.  Phrases
chosen by content index the references: of each run of ``window`` words the
shorter phrase with the least hash, so that equal runs are indexed alike
wherever they stand.  A phrase points to its first occurrence in the corpus.
While the phrases of a document point to consecutive places of one reference,
the factor goes on; a factor of ``window`` words or more is a repeated span.

A run of words across a factor's end can repeat another reference.  Such runs
are looked up whole.  They are few: the first document to hold a run cannot
hold it inside a factor, so the runs outside factors are all that must be
compared, and copies, which consist of factors, add none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import (WordHashes, covered, rows, text_bytes,
                               window_hashes)
from marquee.operators.steps import written

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _phrases(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the phrase at each word, and each window's chosen phrase.
    Phrases are longer than half a window, so neighbours leave no gap."""
    length = window // 2 + 1
    hashes = window_hashes(words, length)
    if len(words) < window:
        return hashes, np.empty(0, np.int64)
    chosen = sliding_window_view(hashes, window - length + 1).argmin(axis=1)
    return hashes, chosen + np.arange(len(chosen))


def _index(window: int):
    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            found = [(np.empty(0, np.uint64), 0, 0, np.empty(0, np.int64))]
            for doc, key, text in rows([batch]):
                hashes, chosen = _phrases(known.of(text.split()), window)
                at = np.unique(chosen)
                # texts that share an id get places of their own
                found.append((hashes[at], doc, len(at),
                              ((key & 0xFFFFFF) << 32) + at))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([f[0] for f in found]).view(np.int64)),
                pa.array(np.repeat([f[1] for f in found],
                                   [f[2] for f in found]).astype(np.int64)),
                pa.array(np.concatenate([f[3] for f in found]))],
                names=["phrase", "doc", "place"])

    return indexed


def _factors(doc: int, words: np.ndarray, window: int, phrase: np.ndarray,
             reference: np.ndarray, place: np.ndarray):
    """Spans (starts, ends, references) of the long factors of one document,
    and the hashes of the windows outside them that may repeat."""
    hashes, chosen = _phrases(words, window)
    at = np.unique(chosen)
    order = np.argsort(phrase)
    phrase, reference, place = phrase[order], reference[order], place[order]
    slot = np.minimum(np.searchsorted(phrase, hashes[at]), len(phrase) - 1)
    known = phrase[slot] == hashes[at]
    source, target = reference[slot], place[slot]
    joined = (known[1:] & known[:-1] & (source[1:] == source[:-1])
              & (source[1:] < doc) & (np.diff(target) == np.diff(at)))
    edge = np.diff(np.concatenate(([0], joined.astype(np.int8), [0])))
    first, last = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    starts, ends = at[first], at[last] + window // 2 + 1
    long = ends - starts >= window
    starts, ends, used = starts[long], ends[long], source[first][long]
    inside = np.zeros(len(chosen) + 1, np.int64)
    np.add.at(inside, starts, 1)
    np.add.at(inside, ends - window + 1, -1)
    shared = np.zeros(len(words), bool)
    shared[at[known]] = True
    open_ = (np.cumsum(inside[:-1]) == 0) & shared[chosen]
    return starts, ends, used, np.unique(window_hashes(words, window)[open_])


def _parse(window: int):
    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            out, pointers = [], batch.column(3)
            phrase, reference, place = (pointers.flatten().field(name).to_numpy()
                                        for name in ("phrase", "reference", "place"))
            bounds = np.cumsum([0, *pointers.value_lengths().to_numpy()]).tolist()
            for k, (doc, key, text) in enumerate(rows([batch.select([0, 1, 2])])):
                own = slice(bounds[k], bounds[k + 1])
                starts, ends, used, open_ = _factors(
                    doc, known.of(text.split()), window,
                    phrase[own].view(np.uint64), reference[own], place[own])
                out.append({
                    "doc": doc, "key": key,
                    "factors": [{"start": s, "length": e - s, "reference": r}
                                for s, e, r in zip(starts.tolist(), ends.tolist(),
                                                   used.tolist())],
                    "open": open_.view(np.int64)})
            yield pa.RecordBatch.from_pylist(out, schema=_PARSED)

    return parsed


_FACTOR = pa.struct([("start", pa.int64()), ("length", pa.int64()),
                     ("reference", pa.int64())])
_PARSED = pa.schema([("doc", pa.int64()), ("key", pa.int64()),
                     ("factors", pa.list_(_FACTOR)),
                     ("open", pa.list_(pa.int64()))])


def repeated_passages(docs: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text",
                      window: int = 13) -> DataFrame:
    """(doc, key, factors, windows) for documents that repeat earlier ones.

    ``factors`` are the long factors (start and length in words, and the
    document referred to); ``windows`` holds the hashes of further runs of
    ``window`` words that an earlier document has too.  ``key`` is the
    text's hash, which tells texts apart that share an id.  Documents without
    id or text have no place in the order and are neither searched nor
    referred to.
    """
    source = docs.where(F.col(id_column).isNotNull()
                        & F.col(text_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("doc"),
        F.xxhash64(text_column).alias("key"), text_bytes(text_column).alias("text"))
    # read twice, so texts are split and hashed once
    phrases = written(source.mapInArrow(
        _index(window), "phrase long, doc long, place long"), "phrases")
    references = written(
        phrases.groupBy("phrase").agg(F.min(F.struct("doc", "place")).alias("first"),
                                      F.max("doc").alias("last"))
               .where(F.col("last") > F.col("first.doc"))
               .select("phrase", F.col("first.doc").alias("reference"),
                       F.col("first.place").alias("place")), "references")
    pointers = (phrases.select("phrase", "doc").join(references, "phrase")
                       .groupBy("doc")
                       .agg(F.collect_list(F.struct("phrase", "reference", "place"))
                             .alias("pointers")))
    parsed = written(
        source.join(pointers, "doc").select("doc", "key", "text", "pointers")
              .mapInArrow(_parse(window),
                          "doc long, key long, factors array<struct<start long, "
                          "length long, reference long>>, open array<long>"),
        "factors")
    runs = parsed.select("doc", F.explode("open").alias("run"))
    first = (runs.groupBy("run").agg(F.min("doc").alias("first"),
                                     F.max("doc").alias("last"))
                 .where(F.col("first") < F.col("last")).select("run", "first"))
    windows = (runs.join(first, "run").where(F.col("doc") > F.col("first"))
                   .groupBy("doc").agg(F.collect_set("run").alias("windows")))
    return written(
        parsed.drop("open").join(windows, "doc", "left")
              .where((F.size("factors") > 0) | F.col("windows").isNotNull())
              .dropDuplicates(["doc", "key"]), "repeats")


def _cut(text: bytes, removed: np.ndarray) -> bytes:
    """``text`` without the removed words; white space between kept words
    stays, and one space stands for each passage taken out."""
    spans = [m.span() for m in _WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate(([1], removed, [1]))))
    return b" ".join(text[spans[a][0]:spans[b - 1][1]]
                     for a, b in edges.reshape(-1, 2).tolist())


def _remove(window: int, text_at: int):
    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            *kept, factors, windows = batch.columns
            texts, totals, losses = [], [], []
            for text, spans, runs in zip(kept[text_at], factors, windows):
                text = text.as_py()
                words = (text or "").encode().split()
                gone = np.zeros(len(words), bool)
                for span in spans.as_py() or ():
                    gone[span["start"]:span["start"] + span["length"]] = True
                if runs.is_valid:
                    hashes = window_hashes(known.of(words), window)
                    again = np.isin(hashes, np.array(runs.as_py(),
                                                     np.int64).view(np.uint64))
                    gone |= covered(np.flatnonzero(again), window, len(words))
                lost = int(gone.sum())
                texts.append(_cut(text.encode(), gone).decode() if lost else text)
                totals.append(len(words))
                losses.append(lost)
            kept[text_at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(totals, pa.int64()), pa.array(losses, pa.int64())],
                names=[*batch.schema.names[:-2], "n_words", "n_removed"])

    return removed


def without_repeats(docs: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text", window: int = 13) -> DataFrame:
    """``docs`` with every word removed that lies in a run of ``window`` words
    also found in a document of smaller id.

    Runs are judged on the texts as given, not on what is left of them.  All
    rows and columns stay, a text removed whole becomes empty, and null texts
    stay null.  ``n_words`` and ``n_removed`` are added and replace columns
    of these names.  Rows that share an id never count as repeats of each
    other; rows without id stay as they are.
    """
    plain = docs.drop("n_words", "n_removed")
    # names that no column of the documents has
    found = repeated_passages(docs, id_column, text_column, window).select(
        F.col("doc").alias("__found_doc"), F.col("key").alias("__found_key"),
        F.col("factors").alias("__factors"), F.col("windows").alias("__windows"))
    keyed = plain.withColumns({"__doc": F.col(id_column).cast("long"),
                               "__key": F.xxhash64(text_column)})
    marked = keyed.join(found, (F.col("__doc") == F.col("__found_doc"))
                        & (F.col("__key") == F.col("__found_key")), "left").select(
        *plain.columns, "__factors", "__windows")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                       for f in plain.schema.fields)
    return marked.mapInArrow(
        _remove(window, plain.columns.index(text_column)),
        f"{schema}, n_words long, n_removed long")


def shortened_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated passages, in their own columns.  Documents of
    which nothing is left are dropped, and ``n_chars`` is counted anew where
    words were removed."""
    own = docs.withColumnsRenamed({"n_words": "__words", "n_removed": "__removed"})
    cut = F.col("n_removed") > 0
    shorter = without_repeats(own).where(F.col("n_removed") < F.greatest(
        "n_words", F.lit(1)))
    if "n_chars" in docs.columns:
        shorter = shorter.withColumn("n_chars", F.when(
            cut, F.length("text").cast(docs.schema["n_chars"].dataType))
            .otherwise(F.col("n_chars")))
    return shorter.drop("n_words", "n_removed").withColumnsRenamed(
        {"__words": "n_words", "__removed": "n_removed"}).select(*docs.columns)


def repeated_words_removed(spark, sf_dir: str) -> DataFrame:
    """Each document's words, how many of them repeat passages of 13 words or
    more of earlier documents, and the SHA-256 of the words that are kept."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")),
                                   r"[\x20\x09-\x0D]+", " "))
    return without_repeats(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
