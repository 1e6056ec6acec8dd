"""Intermediate results written once to shared storage and read back.

A written step cuts the lineage: an executor lost later on costs only the
work since the last step, and a result used twice is computed once.  Steps
lie below ``spark.checkpoint.dir``, which every executor reaches; they stay
there because lazily evaluated results still read them, so the folder should
have an expiry rule.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marquee.session import ensure_checkpoint_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, label: str,
            partition_by: Sequence[str] = ()) -> DataFrame:
    """``df`` written as a Parquet table and read back.  Columns to partition
    by come last in ``df``.

    Shuffle files of the write are of no use once the table exists, so Spark
    is asked to delete them at the end of the write instead of keeping them
    until the application ends.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").partitionBy(*partition_by).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def shuffle_files_deleted(spark: SparkSession):
    """Writes delete their shuffle files at their end, like those of :func:`written`."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
