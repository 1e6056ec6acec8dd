"""Language identification: multinomial naive Bayes over hashed character
n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import rows
from marquee.operators.steps import written

BUCKETS = 1 << 16
UNKNOWN = "und"

#: Languages whose counts or probabilities a task holds at a time.
BLOCK = 256

_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def ngram_buckets(text: str) -> np.ndarray:
    """Buckets of the text's runs of one to three lower-cased characters."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    out, run = [], np.zeros(len(chars), np.uint32)
    for n, factor in enumerate(_FACTORS):
        if len(chars) <= n:
            break
        run = (run[:len(chars) - n] ^ (chars[n:] * factor)) * _FACTORS[0]
        out.append(run >> np.uint32(16))
    return np.concatenate(out) if out else np.empty(0, np.uint32)


def ngram_counts(docs: DataFrame, text_column: str = "text",
                 lang_column: str = "lang") -> DataFrame:
    """(lang, bucket, n) over all documents with a language; each task adds
    its documents up before anything is shuffled."""
    def sums(total: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for lang, counts in total.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at),
                 pa.array(counts[at])], names=["lang", "bucket", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for text, lang in rows(batches):
            if lang not in total:
                if len(total) == BLOCK:
                    yield from sums(total)
                    total.clear()
                total[lang] = np.zeros(BUCKETS + 1, np.int64)
            np.add.at(total[lang], ngram_buckets(text), 1)
            total[lang][BUCKETS] += 1  # documents
        yield from sums(total)

    known = docs.where(F.col(text_column).isNotNull()
                       & F.col(lang_column).isNotNull())
    return (known.select(text_column, lang_column)
                 .mapInArrow(counted, "lang string, bucket long, n long")
                 .groupBy("lang", "bucket").agg(F.sum("n").alias("n")))


class Languages(NamedTuple):
    """Some languages in order of their names, their log priors, and the
    add-one smoothed log probability of each bucket in each of them."""

    names: list[str]
    prior: np.ndarray
    table: np.ndarray


def log_probabilities(counts: DataFrame, block: int = BLOCK) -> list[Languages]:
    """The model: all languages in ``counts``, ``block`` of them at a time, so
    that each matrix stays small enough to broadcast."""
    counts = written(counts, "ngram-counts")
    known = counts.where(F.col("bucket") == BUCKETS).orderBy("lang").collect()
    documents = sum(r.n for r in known)
    model = []
    for at in range(0, len(known), block):
        part = known[at:at + block]
        column = {r.lang: k for k, r in enumerate(part)}
        table = counts.where(F.col("lang").between(part[0].lang, part[-1].lang)
                             & (F.col("bucket") < BUCKETS)).toArrow()
        n = np.ones((BUCKETS, len(part)))
        n[table["bucket"].to_numpy(),
          [column[x] for x in table["lang"].to_pylist()]] += table["n"].to_numpy()
        model.append(Languages(list(column),
                               np.log(np.array([r.n for r in part]) / documents),
                               np.log(n / n.sum(axis=0)).astype(np.float32)))
    return model


def _compared(texts: DataFrame, languages: Languages, last: bool) -> DataFrame:
    """``texts`` with the best language so far, its log probability ``best``
    and that of all languages so far, ``mass``; without the text if ``last``."""
    names, prior, table = languages
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def weighed(text: str, name: str | None, best: float, mass: float) -> tuple:
        found, total = ngram_buckets(text), prior.copy()
        for at in range(0, len(found), 1 << 16):
            total += shared.value[found[at:at + (1 << 16)]].sum(axis=0, dtype=np.float64)
        top = total.max()
        mass = np.logaddexp(mass, top + np.log(np.exp(total - top).sum()))
        return (names[total.argmax()], top, mass) if top > best else (name, best, mass)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [weighed(text.as_py(), *(x.as_py() for x in before))
                   if any(map(str.isalpha, text.as_py() or "")) else (None, None, None)
                   for text, *before in zip(*batch.columns[1:])]
            found = [pa.array([x[k] for x in out], kind) for k, kind in enumerate(
                (pa.string(), pa.float64(), pa.float64()))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:1 if last else 2], *found], names=columns)

    kinds = {"id": "long", "text": "string", "lang_pred": "string",
             "best": "double", "mass": "double"}
    if last:
        del kinds["text"]
    columns = list(kinds)
    return texts.mapInArrow(compared, ", ".join(map(" ".join, kinds.items())))


def predict_language(docs: DataFrame, model: list[Languages],
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, lang_pred, score) for every row, from its whole text.

    The score is the probability of the predicted language.  Null texts and
    texts without a letter, and all texts if the model knows no language, are
    ``und`` with score 0; of equally likely languages the first by name wins.
    Texts are written between blocks of languages, so a task holds the matrix
    of one block.
    """
    least = F.lit(float("-inf"))
    found = docs.select(F.col(id_column).cast("long").alias("id"),
                        F.col(text_column).alias("text"),
                        F.lit(None).cast("string").alias("lang_pred"),
                        least.alias("best"), least.alias("mass"))
    for k, languages in enumerate(model, 1):
        found = _compared(found, languages, k == len(model))
        if k < len(model):
            found = written(found, "languages")
    return found.select(
        "id", F.coalesce("lang_pred", F.lit(UNKNOWN)).alias("lang_pred"),
        F.when(F.col("lang_pred").isNull(), 0.0)
         .otherwise(F.exp(F.col("best") - F.col("mass"))).alias("score"))


def document_languages(spark, sf_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the four fifths
    of them whose id does not hash to the held-out fold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")

    def fold(name: str):
        return F.crc32(F.col(name).cast("string")) % 5

    model = log_probabilities(ngram_counts(docs.where(fold("doc_id") != 0)))
    return predict_language(docs, model).select(
        F.col("id").alias("doc_id"),
        F.coalesce(fold("id") == 0, F.lit(False)).alias("held_out"),
        "lang_pred", "score")
