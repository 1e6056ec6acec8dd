"""Vector codes against a plain search over all entries."""

from __future__ import annotations

import hashlib
import math

import numpy as np

from marquee.llm import vector_codes


def _plain(rows, parts, size, rounds):
    """Codes, errors and codebooks by comparing each part with each entry."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v in sorted(rows.items())}
    width = len(next(iter(whole.values()))) // parts
    cut = {i: [tuple(v[p * width:(p + 1) * width]) for p in range(parts)]
           for i, v in whole.items()}
    books = [[cut[i][p] for i in list(cut)[:size]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k)
                   for k, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = [[] for _ in book]
            for v in cut.values():
                members[nearest(v[p], book)[1]].append(v[p])
            books[p] = [tuple(sum(c) // len(m) for c in zip(*m)) if m else entry
                        for entry, m in zip(book, members)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return ({i: "".join(f"{k:02x}" for _, k in f) for i, f in found.items()},
            {i: sum(e for e, _ in f) for i, f in found.items()},
            hashlib.sha256(",".join(str(x) for b in books for e in b for x in e)
                           .encode()).hexdigest())


def test_codes_against_plain_search(spark, tmp_path, monkeypatch):
    rng = np.random.default_rng(3)
    # few distinct values, so that parts repeat, share prefixes and tie
    rows = {i: (rng.integers(-4, 5, 64) / 16 + rng.integers(0, 2) / 300).tolist()
            for i in range(5, 600)}
    rows |= {i: rows[7] for i in range(700, 760)}
    label = {i: None if i % 3 == 0 else i % 2 for i in rows}
    odd = [(1, None, 1), (2, [1.0, None] * 32, 1), (3, [float("nan")] * 64, 1),
           (4, [float("-inf")] * 64, 1), (900, [], 1), (901, [1.0], 1)]
    spark.createDataFrame([(i, v, label[i]) for i, v in rows.items()] + odd,
                          "vec_id long, embedding array<float>, label int"
                          ).repartition(3).write.parquet(str(tmp_path / "embeddings.parquet"))
    single = {i: np.array(v, np.float32).tolist() for i, v in rows.items()}
    codes, errors, digest = _plain(single, 16, 64, 2)
    got = vector_codes.vector_codes(spark, str(tmp_path)).collect()
    assert {r.vec_id: r.code for r in got} == codes
    assert {r.vec_id: r.error for r in got} == errors
    assert {r.codebooks_sha256 for r in got} == {digest}
    for r in got:
        assert r.label_error == sum(e for i, e in errors.items()
                                    if label[i] == label[r.vec_id])


def test_large_tries_are_split(monkeypatch):
    rng = np.random.default_rng(4)
    parts, entries = rng.integers(-9, 9, (5000, 4)), rng.integers(-9, 9, (30, 4))
    want = ((parts[:, None] - entries) ** 2).sum(axis=2)
    for subtree in (1, 50, 10_000):
        monkeypatch.setattr(vector_codes, "SUBTREE", subtree)
        _, row, code, error = vector_codes._nearest(parts, entries)
        assert (code[row] == want.argmin(axis=1)).all()
        assert (error[row] == want.min(axis=1)).all()


def test_few_huge_and_no_vectors(spark):
    data = spark.createDataFrame([(1, [1e300] * 5, 0), (1, [1e300] * 5, 0), (2, [0.1] * 5, 0)],
                                 "vec_id long, embedding array<double>, label int")
    coded, books = vector_codes.compressed_vectors(data, parts=3, size=2)
    assert [len(e) for e in books.entries] == [2, 2, 2]
    assert sorted(r.code for r in coded.collect())[0] == bytes([0, 0, 0])
    assert vector_codes.compressed_vectors(data.limit(0))[0].count() == 0
