"""The manifest against a plain tree built level by level."""

from __future__ import annotations

import hashlib
import zlib

from marquee.llm import manifest


def _h(*values) -> str:
    return hashlib.sha256("".join(values).encode()).hexdigest()


def _tree(nodes):
    """Root and, for each node, its siblings from the bottom up."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(s, min(s + 8, len(nodes))) for s in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    proofs[leaf] += [nodes[j] for j in run if j != k]
        nodes = [_h(*[nodes[k] for k in run]) for run in runs]
        below = [sum((below[k] for k in run), []) for run in runs]
    return nodes[0], proofs


def test_documents_against_plain_tree(spark, tmp_path):
    # group sizes around a run, a block and several blocks
    sizes = {None: 1, "": 8, "de": 9, "en": 1100, "fr": 512, "é": 65, "zz": 513}
    rows = [(n * 7 + i, None if i % 9 == 4 else f"Text {i} É", lang, None if i % 5 else "s", i)
            for n, (lang, size) in enumerate(sizes.items(), 1) for i in
            range(n * 10_000, n * 10_000 + size)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, "
                                "n_chars int").repartition(5).write.parquet(
        str(tmp_path / "documents.parquet"))

    def leaf(doc, text, lang, source, n):
        return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}"
                    for v in (doc, source, lang, n, text)])

    trees, proofs, subroots = {}, {}, {}
    for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode())):
        own = sorted(r for r in rows if r[2] == lang)
        trees[lang], found = _tree([leaf(*r) for r in own])
        proofs |= {r[0]: p for r, p in zip(own, found)}
    root, above = _tree(list(trees.values()))
    further = dict(zip(trees, above))
    got = {r.doc_id: r for r in manifest.document_manifest(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for row in rows:
        doc, text, lang, *_ = row
        r = got[doc]
        assert (r.leaf, r.subroot, r.root) == (leaf(*row), trees[lang], root)
        assert r.proof_sha256 == _h(*proofs[doc], *further[lang])
        same = text is None or zlib.crc32(str(doc).encode()) % 3 != 0
        assert r.verified == same == (r.folded_root == root)


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(None, None, "a"), (1, "x", "b"), (1, "x", "b"), (1, "x", "c")]
    data = spark.createDataFrame(rows, "id long, group string, leaf string")
    got = manifest.merkle_manifest(data).select("*", manifest.folded("leaf").alias("f"))
    found = got.collect()
    sub = _h("b", "b", "c")
    assert {r.root for r in found} == {r.f for r in found} == {_h("a", sub)}
    assert sorted(r.leaf for r in found) == ["a", "b", "b", "c"]
    assert manifest.merkle_manifest(data.limit(0)).count() == 0


def test_lone_row_is_its_own_root(spark):
    data = spark.createDataFrame([(1, "x", "b")], "id long, group string, leaf string")
    row = manifest.merkle_manifest(data).first()
    assert (row.subroot, row.root, row.witness) == ("b", "b", [])
