"""Quality rules learned from labelled documents.

The rules form a decision list over text statistics.  Sequential covering
learns it: grow a conjunction of thresholds that singles out poor documents,
prune it on rows held back, keep it if it is precise there, set the documents
it covers aside and go on.  The list is applied as one Spark conditional
expression, so its rules can be read, logged and changed by hand.

Toxic documents are poor too.  Their form is that of any other text, so words
that labelled toxic documents use and clean ones hardly do are learned first,
and the share of such words is one of the statistics.
"""

from __future__ import annotations

import string
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import WordHashes, covered, window_hashes
from marquee.operators.steps import written

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_distinct_words", "n_capitals", "n_marks", "n_toxic_words"]

#: What the rules set thresholds on: each a ratio of two counts.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "toxic_words": ("n_toxic_words", "n_words"),
}

_CAPITALS = bytes(range(65, 91))
_BARE = bytes.maketrans((string.ascii_uppercase + string.punctuation).encode(),
                        string.ascii_lowercase.encode() + b" " * len(string.punctuation))


def _bare_words(text: bytes) -> list[bytes]:
    """Words without ASCII punctuation, A-Z lower-cased."""
    return text.translate(_BARE).split()


def _statistics(text: bytes, hashes: WordHashes,
                toxic: frozenset[bytes]) -> tuple[int, ...]:
    words = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    windows = window_hashes(hashes.of(words), 8)
    _, which, found = np.unique(windows, return_inverse=True, return_counts=True)
    again = np.flatnonzero(found[which] > 1) if len(windows) else []
    repeated = int(covered(again, 8, len(words)).sum()) if len(again) else 0
    without = len(text)
    return (len(words), len(b"".join(words).decode()),
            without - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, len(lines), len(set(words)),
            without - len(text.translate(None, _CAPITALS)),
            text.count(b"!") + text.count(b"?"),
            sum(map(toxic.__contains__, _bare_words(text))) if toxic else 0)


def with_statistics(docs: DataFrame, text_column: str = "text",
                    toxic_words: Collection[str] = ()) -> DataFrame:
    """``docs`` with a struct column ``statistics`` of counts over the whole
    text (all 0 for null); a column of that name is replaced.

    ``n_dup_lines`` counts lines with a word that equal an earlier line,
    ``n_repeat_words`` the words in runs of eight found more than once, and
    ``n_toxic_words`` those in ``toxic_words``.
    """
    toxic = frozenset(w.encode() for w in toxic_words)
    plain = docs.drop("statistics")
    at = plain.columns.index(text_column)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = np.array([_statistics((x.as_py() or "").encode(), hashes, toxic)
                              for x in batch.column(at)], np.int64)
            fields = [pa.array(c) for c in found.reshape(-1, len(COUNTS)).T]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.StructArray.from_arrays(fields, COUNTS)],
                names=[*batch.schema.names, "statistics"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                       for f in plain.schema.fields)
    counts = ", ".join(f"{c}: bigint" for c in COUNTS)
    return plain.mapInArrow(counted, f"{schema}, statistics struct<{counts}>")


def base_failed() -> Column:
    """Fewer than 20 words, or over 30 % of them in repeated runs."""
    s = F.col("statistics")
    return (s["n_words"] < 20) | (100 * s["n_repeat_words"] > 30 * s["n_words"])


@dataclass(frozen=True)
class Condition:
    """A ratio on one side of a threshold."""

    ratio: str
    above: bool
    threshold: float

    def holds(self, x: dict[str, np.ndarray]) -> np.ndarray:
        return (x[self.ratio] > self.threshold) == self.above

    def column(self) -> Column:
        value = _ratio(*RATIOS[self.ratio])
        return (value > self.threshold if self.above
                else value <= self.threshold)


def _ratio(part: str, whole: str) -> Column:
    s = F.col("statistics")
    return s[part] / F.greatest(s[whole], F.lit(1))


Rule = tuple[Condition, ...]


def _covers(rule: Rule, x: dict[str, np.ndarray], n: int) -> np.ndarray:
    out = np.ones(n, bool)
    for condition in rule:
        out &= condition.holds(x)
    return out


def _grow(x: dict[str, np.ndarray], poor: np.ndarray) -> Rule:
    """Add the threshold that gains most information until only poor rows are
    covered or nothing is gained."""
    rule: Rule = ()
    inside = np.ones(len(poor), bool)
    while len(rule) < 4 and (~poor[inside]).any():
        p, n = poor[inside].sum(), inside.sum()
        best, gain = None, 1e-9
        for name, values in x.items():
            own = values[inside]
            # many documents share the least value (often 0), so the next
            # one counts as a step even where it lies between quantiles
            steps = np.unique([*np.quantile(own, np.linspace(0, 1, 65), method="lower"),
                               own.min(initial=own.max(), where=own > own.min())])
            for cut in (steps[1:] + steps[:-1]) / 2:
                for above in (True, False):
                    side = inside & ((values > cut) == above)
                    hits, size = poor[side].sum(), side.sum()
                    if hits and size < n:
                        now = hits * (np.log(hits / size) - np.log(p / n))
                        if now > gain:
                            best, gain = Condition(name, above, float(cut)), now
        if best is None:
            break
        rule += (best,)
        inside &= best.holds(x)
    return rule


def learn_rules(sample: pd.DataFrame, precision: float = 0.9) -> list[Rule]:
    """Ordered rules that find ``poor`` documents from the counts of labelled
    ones.  A rule must be right for ``precision`` of the rows ``held_back``,
    so that good documents are kept; the first one that is not ends the list."""
    x = {name: (sample[a] / sample[b].clip(lower=1)).to_numpy(float)
         for name, (a, b) in RATIOS.items()}
    poor, held = (sample[c].to_numpy(bool) for c in ("poor", "held_back"))
    left, rules = np.ones(len(sample), bool), []
    while True:
        parts = [left & ~held, left & held]
        (xg, pg), (xp, pp) = (({k: v[m] for k, v in x.items()}, poor[m])
                              for m in parts)
        if not pg.any():
            break
        rule = _grow(xg, pg)
        scores = []
        for size in range(1, len(rule) + 1):
            hit = pp[_covers(rule[:size], xp, len(pp))]
            # rows of both kinds are added, so a rule needs several hits
            scores.append(((hit.sum() + 1) / (len(hit) + 2), -size))
        if not scores or max(scores)[0] < precision:
            break
        rule = rule[:-max(scores)[1]]
        rules.append(rule)
        left &= ~_covers(rule, x, len(sample))
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True for documents to keep: the first rule that fits rejects."""
    out = F.when(base_failed(), False)
    for rule in rules:
        fits = F.lit(True)
        for condition in rule:
            fits = fits & condition.column()
        out = out.when(fits, False)
    return out.otherwise(True)


def learned_toxic_words(known: DataFrame, least: int = 5,
                        lift: float = 20) -> list[str]:
    """Words that at least ``least`` of the toxic documents in ``known`` (text,
    toxic) hold, and ``lift`` times as large a share of them as of the others.
    ``known`` is a bounded sample, and so are its words."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                words = [w.decode() for w in set(_bare_words((text or "").encode()))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(words, pa.string()), pa.array([toxic] * len(words), pa.bool_())],
                    names=["word", "toxic"])

    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    if not sizes.get(True):
        return []
    inside, outside = F.count_if("toxic"), F.count_if(~F.col("toxic"))
    return [r.word for r in known.select("text", "toxic")
            .mapInArrow(found, "word string, toxic boolean")
            .groupBy("word").agg(inside.alias("inside"), outside.alias("outside"))
            .where((F.col("inside") >= least)
                   & (F.col("inside") * sizes.get(False, 0)
                      >= F.col("outside") * lift * sizes[True]))
            .select("word").collect()]


def rules_from_labels(docs: DataFrame, labels: DataFrame,
                      max_labels: int = 20_000, id_column: str = "doc_id",
                      text_column: str = "text") -> tuple[list[Rule], list[str]]:
    """Rules and toxic words, learned from at most ``max_labels`` labelled
    documents chosen by the hash of their id.

    A document is poor if a label says ``quality`` 0 or ``toxic`` 1 (a column
    that may be missing).  Null ids are ignored, and so are documents of which
    no label says either that or a quality.
    """
    toxic = (F.coalesce(F.col("toxic") == 1, F.lit(False))
             if "toxic" in labels.columns else F.lit(False))
    chosen = (labels.where((F.col("quality").isNotNull() | toxic)
                           & F.col("doc_id").isNotNull())
                    .groupBy(F.col("doc_id").cast("long").alias("labelled"))
                    .agg(F.max(toxic).alias("toxic"),
                         F.max(toxic | F.coalesce(F.col("quality") == 0, F.lit(False)))
                          .alias("poor"))
                    .orderBy(F.xxhash64("labelled"), "labelled").limit(max_labels)
                    .withColumn("held_back",
                                F.crc32(F.col("labelled").cast("string")) % 3 == 0))
    texts = docs.select(F.col(id_column).alias("id"),
                        F.col(text_column).alias("text"))
    known = written(texts.join(F.broadcast(chosen), F.col("id") == F.col("labelled")),
                    "labelled")
    # the rows held back judge the rules, so they must not choose the words
    words = learned_toxic_words(known.where("not held_back"))
    sample = with_statistics(known, toxic_words=words).select(
        "id", "poor", "held_back", "statistics.*")
    rows = sample.toPandas().sort_values(["id", *COUNTS], ignore_index=True)
    failed = (rows["n_words"] < 20) | (
        100 * rows["n_repeat_words"] > 30 * rows["n_words"])
    return learn_rules(rows[~failed].reset_index(drop=True)), words


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns."""
    rules, words = rules_from_labels(docs, labels)
    return with_statistics(docs.withColumnsRenamed(
        {"statistics": "__statistics"}), toxic_words=words).where(verdict(rules)).drop(
        "statistics").withColumnsRenamed({"__statistics": "statistics"})


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Every document's text counts and whether base rules and learned rules
    keep it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    rules, words = rules_from_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return with_statistics(docs.select("doc_id", "text"), toxic_words=words).select(
        "doc_id", *[F.col("statistics")[c].alias(c) for c in counts],
        base_failed().alias("base_failed"), verdict(rules).alias("kept"))
