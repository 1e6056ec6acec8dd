"""The stages run one after another, on odd rows and on none."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_on_odd_rows(spark, odd_dir):
    packed = corpus_pipeline.run(spark, odd_dir).cache()
    assert packed.count() > 0
    per_sequence = packed.groupBy("sequence_id").agg({"length": "sum"})
    assert per_sequence.where("`sum(length)` > 2048").isEmpty()
    assert packed.where("length(ids) != 4 * length").isEmpty()
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    ids = packed.select("doc_id").distinct()
    assert ids.join(docs, ids["doc_id"].eqNullSafe(docs["doc_id"]), "left_anti").isEmpty()


def test_pipeline_without_documents(spark, odd_dir, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{odd_dir}/{table}.parquet").limit(0).write.parquet(
            str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_columns_with_the_operators_names_pass_through(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(60).selectExpr(
        "*", "'kept' as statistics", "'kept' as n_words", "'kept' as n_removed",
        "'kept' as size", "'kept' as key", "'kept' as id", "'kept' as copies",
        "'kept' as doc", "'kept' as factors", "'kept' as windows")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir)
        assert docs.where("n_words = 'kept' and doc = 'kept' and windows = 'kept' "
                          "and statistics = 'kept' and factors = 'kept'").count() > 0
