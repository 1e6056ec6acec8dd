"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Patterns with checks find what is written in full.  A skip-chain conditional
random field then finds what they miss, such as a number that comes again
without its country code.  Its nodes are the words with a digit or an at sign.
Neighbouring words share potentials, and so do similar words anywhere in the
document: each is linked to the first of its kind.  Loopy message passing
settles the labels of all words together, with those that patterns found fixed.

The weights are learned from the patterns' own findings in a sample of the
documents.  Half of the words hide their features there, so that the field
learns what neighbours and similar words say about each other.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import rows
from marquee.operators.steps import written

KINDS = ("email", "ip", "card", "phone")
#: Digits at most in numbers that may be written as several words.
_LONGEST = {"card": 19, "phone": 15}
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TELLING = re.compile(r"[0-9@]")
_SPACE = r"\x20\x09-\x0D"
_WORD = re.compile(rf"(?<![^{_SPACE}])[^{_SPACE}0-9@]*+[0-9@][^{_SPACE}]*")
_CORE = re.compile(r"[A-Za-z0-9+(](?:.*[A-Za-z0-9)])?", re.DOTALL)
_RUN = re.compile(r"([0-9]+)|[^\W\d_]+")

#: Features of a word, each hashed to one of ``BUCKETS`` weights.
FEATURES, BUCKETS = 5, 1 << 14
LABELS = len(KINDS) + 1  # 0: no personal data
#: Weight of similar words having the same label, before anything is learned.
AGREEMENT = 2.0


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    ahead = [int(d) for d in reversed(digits)]
    return (sum(ahead[::2]) + sum(sum(divmod(2 * d, 10)) for d in ahead[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) in code points of what the patterns find, in order.
    Spans of one kind do not overlap; a match that fails its check is dropped."""
    found, last, since = [], 0, 0
    for m in _DOMAIN.finditer(text):
        before = text[max(last, since):m.start()]
        size = len(before) - len(before.rstrip(_LOCAL))
        since = m.start() + 1
        if size:
            last = m.end()
            found.append((m.start() - size, 0, last))
    for m in _IP.finditer(text):
        # longer parts would be slow to convert, and are too large anyway
        if all(len(p) < 4 or not p[:-3].strip("0") for p in m[0].split(".")) and all(
                int(p[-3:]) < 256 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() < 38 and 14 <= len(_digits(m[0])) <= 19 and passes_luhn(
                _digits(m[0])):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_digits(m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _features(core: str, digits: str, before: str) -> list[int]:
    shape = _RUN.sub(lambda m: f"9{len(m[1])}" if m[1] else "a", core)
    luhn = 14 <= len(digits) <= 19 and passes_luhn(digits)
    return [zlib.crc32(text.encode()) % BUCKETS for text in (
        "", f"shape {shape}", f"digits {len(digits)} {luhn}",
        f"letters {any(c.isalpha() for c in core)} {'@' in core}", f"after {before}")]


def _nodes(text: str, spans: list[tuple[int, int, int]]) -> list[tuple]:
    """(start, end, digits, label, beside, link, features) of each word that may be
    personal data.  ``beside`` tells that it follows the one before directly, and
    ``link`` is the first similar word."""
    nodes, first, at, end = [], {}, 0, -1
    for m in _WORD.finditer(text):
        core = _CORE.search(m[0])
        if core is None:
            continue
        start, stop = m.start() + core.start(), m.start() + core.end()
        while at < len(spans) and spans[at][2] <= start:
            at += 1
        label = next((kind + 1 for a, kind, b in spans[at:at + 8] if a < stop and b > start), 0)
        digits = _digits(core[0])
        lettered = "@" in core[0] or any(c.isalpha() for c in core[0])
        link = len(nodes)
        if lettered or len(digits) > 3:  # shorter numbers are alike by chance
            link = first.setdefault(core[0].lower() if lettered else digits[-7:], link)
        beside = end >= 0 and text[end:m.start()].isspace()
        words = text[max(0, m.start() - 40):m.start()].split()
        before = words[-1].strip(":.,=").lower() if words else ""
        nodes.append((start, stop, len(digits), label, beside, link,
                      _features(core[0], digits, "" if _TELLING.search(before) else before)))
        end = m.end()
    return nodes


_SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
_NODE = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("digits", pa.int32()),
                   ("label", pa.int32()), ("beside", pa.bool_()), ("link", pa.int32()),
                   ("features", pa.list_(pa.int32()))])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, nodes = [], []
        for text, in rows([batch.select([1])]):
            telling = text is not None and _TELLING.search(text) is not None
            spans.append(pattern_spans(text) if telling else [])
            nodes.append(_nodes(text, spans[-1]) if telling else [])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(spans, pa.list_(_SPAN)),
             pa.array(nodes, pa.list_(_NODE))], names=["id", "spans", "nodes"])


@dataclass(frozen=True)
class Field:
    """Weights of features, of neighbouring words and of similar words."""

    words: np.ndarray
    neighbours: np.ndarray
    similar: np.ndarray


@dataclass(frozen=True)
class _Graph:
    """The nodes of many documents, and their edges."""

    features: np.ndarray
    label: np.ndarray
    near: np.ndarray  # nodes that directly follow the one before
    far: np.ndarray   # pairs of similar nodes


def _graph(documents: pa.ListArray) -> _Graph:
    nodes = documents.flatten()
    shift = np.repeat(documents.offsets.to_numpy()[:-1] - documents.offsets[0].as_py(),
                      np.diff(documents.offsets.to_numpy()))
    link = nodes.field("link").to_numpy() + shift
    linked = np.flatnonzero(link != np.arange(len(link)))
    return _Graph(nodes.field("features").flatten().to_numpy().reshape(-1, FEATURES),
                  nodes.field("label").to_numpy(),
                  np.flatnonzero(nodes.field("beside").to_numpy(zero_copy_only=False)),
                  np.stack([link[linked], linked], axis=1))


def fit_field(graph: _Graph, steps: int = 200, decay: float = 1e-4) -> Field:
    """Weights that make each label likely given those around it.

    Similar words are taken to agree unless the examples say otherwise, since few
    documents repeat themselves.  A word that patterns passed over is no example
    if it resembles one that they found.
    """
    size = len(graph.label)
    expected = (0.0, 0.0, AGREEMENT * np.eye(LABELS))
    field = [np.zeros((BUCKETS, LABELS)), np.zeros((LABELS, LABELS)), expected[2].copy()]
    if not size:
        return Field(*field)
    shown = np.random.default_rng(0).random(size) < 0.5
    # every word counts twice: with its features, and perhaps without them
    weight = np.stack([np.ones(size), shown]).T[:, :, None]
    one = np.eye(LABELS)[graph.label]
    near, far = graph.near, graph.far
    group = np.arange(size)
    group[far[:, 1]] = far[:, 0]
    found = np.zeros(size, bool)
    np.logical_or.at(found, group, graph.label > 0)
    sure = (graph.label > 0) | ~found[group]
    far = far[sure[far].all(axis=1)]
    slope, spread = [np.zeros_like(w) for w in field], [np.zeros_like(w) for w in field]
    for step in range(1, steps + 1):
        around = np.zeros((size, LABELS))
        np.add.at(around, near, one[near - 1] @ field[1])
        np.add.at(around, near - 1, one[near] @ field[1].T)
        np.add.at(around, far[:, 1], one[far[:, 0]] @ field[2])
        np.add.at(around, far[:, 0], one[far[:, 1]] @ field[2].T)
        own = field[0][graph.features].sum(axis=1)
        score = np.stack([around + own * weight[:, 0], around + own * weight[:, 1]], axis=1)
        score = np.exp(score - score.max(axis=2, keepdims=True))
        miss = one[:, None] - score / score.sum(axis=2, keepdims=True)
        miss[~sure] = 0
        every = miss.sum(axis=1)
        gain = [np.zeros_like(w) for w in field]
        np.add.at(gain[0], graph.features, (miss * weight).sum(axis=1)[:, None])
        gain[1] += one[near - 1].T @ every[near] + every[near - 1].T @ one[near]
        gain[2] += one[far[:, 0]].T @ every[far[:, 1]] + every[far[:, 0]].T @ one[far[:, 1]]
        for k, w in enumerate(field):
            g = gain[k] / size - decay * (w - expected[k])
            slope[k] += 0.1 * (g - slope[k])
            spread[k] += 0.01 * (g * g - spread[k])
            w += 0.1 * (slope[k] / (1 - 0.9 ** step)) / (
                np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-8)
    return Field(*field)


def settled_labels(graph: _Graph, field: Field, sweeps: int = 100) -> np.ndarray:
    """Probability of each label at each node, by loopy message passing until no
    message changes.  Graphs with loops need not settle, so it ends after
    ``sweeps`` at the latest."""
    own = field.words[graph.features].sum(axis=1)
    known = np.flatnonzero(graph.label)
    own[known] = np.where(np.eye(LABELS)[graph.label[known]] > 0, 0.0, -50.0)
    near, far = graph.near, graph.far
    source = np.concatenate([near - 1, far[:, 0], near, far[:, 1]])
    target = np.concatenate([near, far[:, 1], near - 1, far[:, 0]])
    edges = len(source) // 2
    tables = np.stack([field.neighbours, field.similar, field.neighbours.T, field.similar.T])
    which = np.repeat([0, 1, 2, 3], [len(near), len(far)] * 2)
    messages = np.zeros((2 * edges, LABELS))
    for _ in range(sweeps):
        belief = own.copy()
        np.add.at(belief, target, messages)
        without = belief[source] - np.roll(messages, edges, axis=0)
        new = np.logaddexp.reduce(without[:, :, None] + tables[which], axis=1)
        new -= new.max(axis=1, keepdims=True)
        change = np.abs(new - messages).max(initial=0)
        messages = (new + messages) / 2
        if change < 1e-3:
            break
    belief = own.copy()
    np.add.at(belief, target, messages)
    belief = np.exp(belief - belief.max(axis=1, keepdims=True))
    return belief / belief.sum(axis=1, keepdims=True)


def _joined(nodes: list[dict], labels: list[int]) -> list[tuple[int, int, int]]:
    """Spans of newly labelled words; those that may be parts of one number are
    joined."""
    found, before, digits = [], 0, 0
    for node, label in zip(nodes, labels):
        new = label if not node["label"] else 0
        digits += node["digits"]
        if new and new == before and node["beside"] and digits <= _LONGEST.get(
                KINDS[new - 1], 0):
            found[-1] = (*found[-1][:2], node["end"])
        elif new:
            found.append((node["start"], new - 1, node["end"]))
            digits = node["digits"]
        before = new
    return found


def _complete(field: Field):
    def completed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                chance = settled_labels(_graph(part.column(2)), field)
                labels = np.where(chance.max(axis=1) > 0.5, chance.argmax(axis=1), 0).tolist()
                more, at = [], 0
                for nodes in part.column(2).to_pylist():
                    more.append(_joined(nodes, labels[at:at + len(nodes)]))
                    at += len(nodes)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:2], pa.array(more, pa.list_(_SPAN))],
                    names=["id", "spans", "more"])

    return completed


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  sample: int = 5_000, longest: int = 1_000) -> DataFrame:
    """(id, spans, more) for every row: what patterns find, and what the random
    field adds to it, as (start, kind, end) in code points.

    Null and empty texts hold nothing.  Repeated rows are searched alike.  The
    field is learned from about ``sample`` documents, chosen by hash among those
    with at least one word to judge and at most ``longest``.
    """
    span = "array<struct<start: int, kind: int, end: int>>"
    searched = written(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("t"))
                           .mapInArrow(_search, f"id {docs.schema[id_column].dataType.simpleString()}"
                                       f", spans {span}, nodes array<struct<start: int, end: int, "
                                       "digits: int, label: int, beside: boolean, "
                                       "link: int, features: array<int>>>"), "searched")
    fit = searched.where(F.size("nodes").between(1, longest))
    share = sample / max(fit.count(), sample)
    pick = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20)))
    examples = fit.where(pick).select("id", "nodes").toArrow().sort_by("id")
    field = fit_field(_graph(examples["nodes"].combine_chunks()))
    return searched.mapInArrow(_complete(field), searched.select("id", "spans").withColumn(
        "more", F.col("spans")).schema)


def document_personal_data(spark, sf_dir: str) -> DataFrame:
    """What each document holds: counts by kind and a digest of the patterns'
    findings, and all spans as ``kind:start:end``."""
    found = personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    kinds = F.array(*[F.lit(k) for k in KINDS])

    def listed(spans):
        return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
            ":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")

    def number(k: int):
        return F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long")

    return found.select(
        F.col("id").alias("doc_id"),
        *[number(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)],
        F.sha2(listed(F.col("spans")), 256).alias("base_sha256"),
        listed(F.concat("spans", "more")).alias("spans"))
