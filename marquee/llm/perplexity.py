"""Language-model scores from a class-based bigram model.

Exchange clustering puts words into classes so that the class of a word says
as much as possible about the class of the next.  A word's probability is then
that of its class after the class before, times that of the word within its
class.  The most frequent words are clustered one by one, together with one
item for each shape of the others (last character and first letter outside
ASCII).  Spark then counts which classes each other word stands next to, and
the word goes to the class that gains most by it.  So every word of the corpus
has a class of its own, and only words never seen are judged by their shape.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import WordHashes, rows, text_bytes
from marquee.operators.steps import written

SHAPES = 64
_SHAPE_SHIFT = np.uint64(58)
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_OUTSIDE_ASCII = re.compile(rb"[\xc0-\xff][\x80-\xbf]*")
#: Stands for the end of a document; no word can be a line feed.
END = b"\n"


def _shape(word: bytes) -> int:
    found = _OUTSIDE_ASCII.search(word)
    letter = 1 + ord(found[0].decode()) % 31 if found else 0
    return 32 * (not word[-1:].isalnum() and word[-1] < 128) + letter


class WordIds(WordHashes):
    """Word hashes whose top six bits tell the word's shape."""

    def __missing__(self, word: bytes) -> int:
        value = (super().__missing__(word) >> 6) | (_shape(word) << 58)
        if word in self:
            self[word] = value
        return value

    def tokens(self, text: bytes | None) -> np.ndarray:
        """Ids of the lower-cased words, then of the end."""
        return self.of([*(text or b"").lower().split(), END])


@dataclass(frozen=True)
class ClassModel:
    """Everything a task needs to score texts; its size is set by parameters
    and does not grow with the corpus."""

    shapes: np.ndarray         # class of an unseen word by its shape
    frequent: np.ndarray       # ids of frequent words, ascending
    counts: np.ndarray         # their counts
    kinds: np.ndarray          # their classes
    classes_total: np.ndarray  # log10 of each class's smoothed word count
    tokens: int
    vocabulary: int
    transitions: np.ndarray | None = None  # log10 P(class | class before)


def _items(words: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Position of each word among the clustered items."""
    if not len(words):
        return (ids >> _SHAPE_SHIFT).astype(np.int64)
    at = np.minimum(np.searchsorted(words, ids), len(words) - 1)
    return np.where(words[at] == ids, at,
                    len(words) + (ids >> _SHAPE_SHIFT).astype(np.int64))


def word_ids(docs: DataFrame, id_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """(id, row, words) for every row: its words as 64-bit ids, written once so that
    texts are split and hashed only here.  ``row`` is a hash of the whole row.
    Null texts count as empty and consist of the end alone."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = WordIds()
        for batch in batches:
            words = [ids.tokens(text).tobytes() for text, in rows([batch.select([2])])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(words, pa.binary())],
                names=["id", "row", "words"])

    return written(docs.select(
        F.col(id_column).cast("long").alias("id"), F.xxhash64(id_column, text_column).alias("row"),
        text_bytes(text_column)).mapInArrow(hashed, "id long, row long, words binary"),
        "word-ids")


def _ids(words: bytes) -> np.ndarray:
    return np.frombuffer(words, np.uint64)


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all ``texts`` (with ``words``)."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_ids(text) for text, in rows([batch])]
            words, n = np.unique(np.concatenate([np.empty(0, np.uint64), *found]),
                                 return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    return (texts.select("words").mapInArrow(counted, "word long, n long")
                 .groupBy("word").agg(F.sum("n").alias("n")))


def item_pairs(texts: DataFrame, words: np.ndarray) -> DataFrame:
    """(pair, n): how often an item follows another, over all texts."""
    size = len(words) + SHAPES

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for text, in rows(batches):
            items = _items(words, _ids(text))
            np.add.at(total, np.roll(items, 1) * size + items, 1)
        at = np.flatnonzero(total)
        for start in range(0, len(at), 1 << 18):
            part = at[start:start + (1 << 18)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(total[part])], names=["pair", "n"])

    return (texts.select("words").mapInArrow(counted, "pair long, n long")
                 .groupBy("pair").agg(F.sum("n").alias("n")))


def _h(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_clusters(pairs: np.ndarray, classes: int) -> np.ndarray:
    """Class of each item: items move one by one to the class that raises the
    likelihood of the pair counts most, until none moves.  Every move raises it by
    more than rounding can, so this ends."""
    size = len(pairs)
    least = 1e-6 + 1e-12 * float(_h(pairs.sum()))
    pairs = pairs.astype(np.float64)
    order = np.argsort(-pairs.sum(axis=0), kind="stable")
    label = np.empty(size, np.int64)
    label[order] = np.arange(size) % classes
    member = np.eye(classes)[label]
    after, before = pairs @ member, pairs.T @ member  # item by class
    table = member.T @ after
    moved = 1
    while moved:
        moved = 0
        for item in order.tolist():
            old = label[item]
            right, left = after[item].copy(), before[item].copy()
            own = pairs[item, item]
            right[old] -= own
            left[old] -= own
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= own
            gain = (_h(table + right) - _h(table)).sum(axis=1)
            gain += (_h(table + left[:, None]) - _h(table)).sum(axis=0)
            here = np.diagonal(table)
            gain += (_h(here + right + left + own) - _h(here + right)
                     - _h(here + left) + _h(here))
            # a class keeps its pairs with the item wherever that goes
            for sums, add in ((table.sum(axis=1) + left, right.sum() + own),
                              (table.sum(axis=0) + right, left.sum() + own)):
                gain -= _h(sums + add) - _h(sums)
            new = int(gain.argmax())
            if gain[new] <= gain[old] + least:
                new = old
            table[new] += right
            table[:, new] += left
            table[new, new] += own
            if new != old:
                moved += 1
                label[item] = new
                for sums, column in ((after, pairs[:, item]),
                                     (before, pairs[item])):
                    sums[:, old] -= column
                    sums[:, new] += column
    return label


def word_contexts(texts: DataFrame, words: np.ndarray, label: np.ndarray) -> DataFrame:
    """(word, around) for all words but ``words``: two bytes for each time a word
    occurs, the class that comes next and the class before.  A word has a row for
    each block of text it occurs in, so far fewer rows are shuffled than words read."""
    def gathered(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        word, around = (np.concatenate(c) for c in zip(*found))
        order = np.argsort(word)
        word = word[order]
        first = np.flatnonzero(np.diff(word, prepend=~word[:1]))
        ends = np.append(first, len(word)).astype(np.int32) * 2
        return pa.RecordBatch.from_arrays(
            [pa.array(word[first].view(np.int64)), pa.Array.from_buffers(
                pa.binary(), len(first),
                [None, pa.py_buffer(ends), pa.py_buffer(around[order])])],
            names=["word", "around"])

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = label.astype(np.uint8)
        found, size = [], 0
        for text, in rows(batches):
            tokens = _ids(text)
            items = _items(words, tokens)
            kind, other = kinds[items], items >= len(words)
            around = np.stack([np.roll(kind, -1), np.roll(kind, 1)], axis=1)
            found.append((tokens[other], around[other]))
            size += len(tokens)
            if size > 1 << 21:
                yield gathered(found)
                found, size = [], 0
        if found:
            yield gathered(found)

    return texts.select("words").mapInArrow(contexts, "word long, around binary")


def _best_classes(table: np.ndarray, old: np.ndarray, context: np.ndarray,
                  n: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each word the class that raises the likelihood most, all others
    staying where they are.  A word's contexts begin at ``first``."""
    cells = np.concatenate([table.T, table])
    most = n.max() + 1
    pairs, which = np.unique(context * most + n, return_inverse=True)
    at = cells[pairs // most]
    gain = np.add.reduceat((_h(at + (pairs % most)[:, None]) - _h(at))[which], first)
    here = cells[context, np.repeat(old, np.diff([*first, len(n)]))]
    stay = np.add.reduceat(_h(here) - _h(here - n), first)
    times = np.add.reduceat(n, first) / 2  # each token has a next and a last
    for sums in (table.sum(axis=1), table.sum(axis=0)):
        gain -= _h(sums + times[:, None]) - _h(sums)
        stay -= _h(sums[old]) - _h(sums[old] - times)
    gain[np.arange(len(old)), old] = stay + 1e-6
    return gain.argmax(axis=1)


def other_words(contexts: DataFrame, table: np.ndarray,
                shapes: np.ndarray) -> DataFrame:
    """(word, n, class) of the words in ``contexts``."""
    width = 2 * len(table)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                word, around = batch.slice(start, 500).columns
                parts = around.flatten()
                ends = np.cumsum([0, *pc.binary_length(parts).to_numpy()])
                times = np.diff(ends[np.cumsum([0, *around.value_lengths().to_numpy()])]) // 2
                pairs = np.frombuffer(b"".join(parts.to_pylist()), np.uint8).reshape(-1, 2)
                row = np.repeat(np.arange(len(word)) * width, times)
                found = np.bincount(np.concatenate(
                    [row + pairs[:, 0], row + pairs[:, 1] + len(table)]))
                cells = np.flatnonzero(found)
                first = np.searchsorted(cells, np.arange(len(word)) * width)
                old = shapes[word.to_numpy().view(np.uint64) >> _SHAPE_SHIFT]
                kind = _best_classes(table, old, cells % width, found[cells], first)
                yield pa.RecordBatch.from_arrays(
                    [word, pa.array(times), pa.array(kind.astype(np.int32))],
                    names=["word", "n", "class"])

    # dealt by word first, so that rows are gathered once, after the shuffle
    return contexts.repartition("word").groupBy("word").agg(
        F.collect_list("around").alias("around")
    ).mapInArrow(chosen, "word long, n long, class int")


def _most_frequent(words: DataFrame, most: int) -> DataFrame:
    """Words of ``words`` (with ``n``) above a count that at most ``most`` of them
    reach.  The count is read off a histogram, so no task sorts words."""
    step = F.floor(F.log2("n") * 16)
    sizes = words.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("size")).collect()
    least, room = 64 * 16, most
    for row in sorted(sizes, reverse=True):
        room -= row["size"]
        if room < 0:
            break
        least = row["step"]
    return words.where(step >= least)


def fit_classes(texts: DataFrame, clustered: int = 1000, classes: int = 64,
                frequent: int = 200_000) -> tuple[ClassModel, DataFrame]:
    """The model of all ``texts`` (with ``words``) but for its transitions, and
    (word, n, class) of all words that are not clustered one by one."""
    if classes > 256:
        raise ValueError("a class is kept in one byte, so there are 256 at most")
    top = word_counts(texts).orderBy(F.desc("n"), "word").limit(
        min(clustered, frequent)).toArrow()
    ids, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(ids)
    words, n = ids[order], n[order]
    size = len(words) + SHAPES
    found = item_pairs(texts, words).toArrow()
    pairs = np.zeros(size * size, np.int64)
    pairs[found["pair"].to_numpy()] = found["n"].to_numpy()
    pairs = pairs.reshape(size, size)
    label = exchange_clusters(pairs, classes)
    member = np.eye(classes)[label]
    own, shapes = label[:len(words)], label[len(words):]
    others = written(other_words(
        word_contexts(texts, words, label),
        member.T @ pairs @ member, shapes), "words")
    total = np.bincount(own, n, classes)
    types = np.bincount(own, minlength=classes)
    for kind, tokens, kinds in others.groupBy("class").agg(
            F.sum("n"), F.count(F.lit(1))).collect():
        total[kind] += tokens
        types[kind] += kinds
    more = _most_frequent(others, frequent - len(words)).toArrow()
    ids = np.concatenate([words, more["word"].to_numpy().view(np.uint64)])
    order = np.argsort(ids)
    return ClassModel(
        shapes.astype(np.uint8), ids[order],
        np.concatenate([n, more["n"].to_numpy()])[order],
        np.concatenate([own, more["class"].to_numpy()]).astype(np.uint8)[order],
        np.log10(total + types + 1), int(total.sum()), int(types.sum())), others


def class_sequences(texts: DataFrame, model: ClassModel, others: DataFrame) -> DataFrame:
    """(id, n_tokens, n_known, seen, kinds) for every row of ``texts``, as
    :func:`word_ids` returns them: the classes of its tokens, a byte each, and the
    sum of log10(count + 1) over them.

    Rare words are joined from ``others``, so every word has its exact count and its
    class however large the vocabulary is.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        known = len(m.frequent) > 0
        logs = np.log10(m.counts + 1)
        for batch in batches:
            out = []
            for doc, row, text in rows([batch]):
                tokens = _ids(text)
                kinds = m.shapes[tokens >> _SHAPE_SHIFT]
                hit = np.zeros(len(tokens), bool)
                seen = 0.0
                if known:
                    at = np.minimum(np.searchsorted(m.frequent, tokens),
                                    len(m.frequent) - 1)
                    hit = m.frequent[at] == tokens
                    kinds[hit] = m.kinds[at[hit]]
                    seen = logs[at[hit]].sum()
                out.append((doc, row, len(tokens), int(hit.sum()), seen, kinds.tobytes(),
                            np.flatnonzero(~hit), tokens[~hit].view(np.int64)))
            columns = list(zip(*out)) if out else [()] * 8
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, _LOOKED_UP.types)],
                schema=_LOOKED_UP)

    def completed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, kinds, places, found = batch.columns
            out = []
            for text, at, kind in zip(kinds, places, found):
                text = np.frombuffer(text.as_py(), np.uint8)
                if at.is_valid:
                    text = text.copy()
                    text[at.values.to_numpy()] = kind.values.to_numpy()
                out.append(text.tobytes())
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(out, pa.binary())],
                names=["id", "n_tokens", "n_known", "seen", "kinds"])

    partial = written(texts.select("id", "row", "words").mapInArrow(
        looked_up, "id long, row long, n_tokens long, hits long, seen double, "
                   "kinds binary, places array<long>, rare array<long>"), "lookups")
    rare = (partial.where(F.size("rare") > 0).dropDuplicates(["row"])
                   .select("row", F.explode(F.arrays_zip("places", "rare")).alias("w"))
                   .select("row", "w.places", F.col("w.rare").alias("word"))
                   .join(others, "word").groupBy("row")
                   .agg(F.count(F.lit(1)).alias("more"),
                        F.sum(F.log10(F.col("n") + 1)).alias("add"),
                        F.collect_list("places").alias("at"),
                        F.collect_list("class").alias("found")))
    zero = F.lit(0)
    return partial.join(rare, "row", "left").select(
        "id", "n_tokens", (F.col("hits") + F.coalesce("more", zero)).alias("n_known"),
        (F.col("seen") + F.coalesce("add", zero)).alias("seen"), "kinds", "at", "found"
    ).mapInArrow(completed, "id long, n_tokens long, n_known long, seen double, kinds binary")


_LOOKED_UP = pa.schema([("id", pa.int64()), ("row", pa.int64()),
                        ("n_tokens", pa.int64()), ("hits", pa.int64()),
                        ("seen", pa.float64()), ("kinds", pa.binary()),
                        ("places", pa.list_(pa.int64())), ("rare", pa.list_(pa.int64()))])


def with_transitions(model: ClassModel, sequences: DataFrame) -> ClassModel:
    """``model`` with the smoothed transitions between classes in
    ``sequences``."""
    size = len(model.classes_total)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for text, in rows(batches):
            kinds = np.frombuffer(text, np.uint8).astype(np.int64)
            np.add.at(total, np.roll(kinds, 1) * size + kinds, 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(size * size)), pa.array(total)], names=["pair", "n"])

    found = (sequences.select("kinds").mapInArrow(counted, "pair long, n long")
                      .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    table = np.ones(size * size)
    table[found["pair"].to_numpy()] += found["n"].to_numpy()
    table = table.reshape(size, size)
    return replace(model, transitions=np.log10(table / table.sum(axis=1, keepdims=True)))


def sequence_scores(sequences: DataFrame, model: ClassModel) -> DataFrame:
    """(id, n_tokens, n_known, base_score, score) for every row.

    Scores are log10 probabilities of the whole text, ``base_score`` that of
    single words with add-one counts.
    """
    shared = sequences.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        unit = np.log10(m.tokens + m.vocabulary + 1)
        for batch in batches:
            doc, size, known, seen, texts = batch.columns
            own = []
            for text in texts:
                kinds = np.frombuffer(text.as_py(), np.uint8)
                own.append(m.transitions[np.roll(kinds, 1), kinds].sum()
                           - m.classes_total[kinds].sum())
            seen = seen.to_numpy()
            yield pa.RecordBatch.from_arrays(
                [doc, size, known, pa.array(seen - size.to_numpy() * unit),
                 pa.array(seen + np.array(own, np.float64))],
                names=["id", "n_tokens", "n_known", "base_score", "score"])

    return sequences.select("id", "n_tokens", "n_known", "seen", "kinds").mapInArrow(
        scored, "id long, n_tokens long, n_known long, base_score double, score double")


def fit_class_model(docs: DataFrame, text_column: str = "text",
                    clustered: int = 1000, classes: int = 64,
                    frequent: int = 200_000) -> tuple[ClassModel, DataFrame]:
    """The model of all texts in ``docs``, and (word, n, class) of all words
    that are not clustered one by one."""
    texts = word_ids(docs.withColumn("__id", F.lit(0)), "__id", text_column)
    model, others = fit_classes(texts, clustered, classes, frequent)
    sequences = class_sequences(texts, model, others)
    return with_transitions(model, sequences), others


def score_texts(docs: DataFrame, model: ClassModel, others: DataFrame,
                id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The scores of :func:`sequence_scores` for every row of ``docs``."""
    return sequence_scores(
        class_sequences(word_ids(docs, id_column, text_column), model, others), model)


def document_scores(spark, sf_dir: str) -> DataFrame:
    """Scores of all documents under a model learned from six sevenths of
    them; documents held out are marked."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")

    def held_out(name: str):
        return F.coalesce(F.crc32(F.col(name).cast("string")) % 7 == 2, F.lit(False))

    texts = word_ids(docs)
    model, others = fit_classes(texts.where(~held_out("id")))
    sequences = written(class_sequences(texts, model, others), "classes")
    model = with_transitions(model, sequences.where(~held_out("id")))
    return sequence_scores(sequences, model).select(
        F.col("id").alias("doc_id"), held_out("id").alias("held_out"), "n_tokens",
        "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
