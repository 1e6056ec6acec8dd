"""Continuous ingest of daily deliveries with Structured Streaming.

Deliveries land as Parquet files with the raw dump schema (fixed, never
inferred).  Each micro-batch is decoded on the executors and merged into the
typed table by key, the latest delivery time winning; the stream's progress
lives in a checkpoint, so a stopped job resumes where it left off, and
because the merge is idempotent a batch replayed after a failure changes
nothing.

Family counts come from a table of the same kind that holds only each title's
current family, so a title whose type changes between versions moves from one
family to the other.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import specs
from marquee.functions.decode import decode_columns
from marquee.functions.family import family_of
from marquee.operators.merge import KeyedTable
from marquee.sources.raw import raw_path, raw_schema
from marquee.warehouse import Warehouse

_GLOB = set("*?[]{}")


def stream_path(path: str) -> str:
    """A file-stream source path for a landing folder or a single file.

    The last path component is wrapped in a one-way brace glob, which
    matches exactly that name, so a single Parquet file can serve as a
    stream source just like a folder of delivery files.
    """
    head, tail = os.path.split(path.rstrip("/"))
    if not tail or _GLOB & set(tail):
        return path
    return os.path.join(head, "{" + tail + "}")


def read_deliveries(spark: SparkSession, path: str, spec: specs.TableSpec,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    reader = (spark.readStream.schema(raw_schema(spec))
                   .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def _run(query_builder, checkpoint: str, trigger_once: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def ingest_current(spark: SparkSession, path: str, spec: specs.TableSpec,
                   warehouse: Warehouse, table: str, key: str,
                   checkpoint: str | None = None,
                   max_files_per_trigger: int | None = None,
                   columns: Sequence[Column] | None = None) -> DataFrame:
    """Consume every delivery available under ``path`` and keep ``table``
    holding each key's latest record: the decoded fields, or ``columns`` of
    the raw rows."""
    target = KeyedTable(warehouse, table, key=key)
    decoded = read_deliveries(spark, path, spec, max_files_per_trigger).select(
        *(columns or decode_columns(spec)))

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        target.upsert(batch)

    ckpt = checkpoint or f"{warehouse.location}/_checkpoints/{table}"
    _run(decoded.writeStream.foreachBatch(merge_batch), ckpt)
    if not warehouse.exists(table):
        empty = spark.createDataFrame([], decoded.schema)
        warehouse.write(empty, table)
    return target.read()


def stream_ingest_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the title deliveries into the typed titles table."""
    wh = Warehouse.fresh(spark, "stream_ingest_titles")
    return ingest_current(spark, raw_path(source_dir, specs.TITLES),
                          specs.TITLES, wh, "movies", key="id")


def stream_ratings_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the rating deliveries into the typed ratings table."""
    wh = Warehouse.fresh(spark, "stream_ratings_current")
    return ingest_current(spark, raw_path(source_dir, specs.RATINGS),
                          specs.RATINGS, wh, "ratings", key="id")


# -- family counts ----------------------------------------------------------------

def maintain_family_counts(spark: SparkSession, path: str,
                           warehouse: Warehouse, table: str = "title_families",
                           checkpoint: str | None = None,
                           max_files_per_trigger: int | None = None
                           ) -> DataFrame:
    """Keep each title's current family while deliveries stream in, and count
    the titles of every family."""
    family = family_of(F.when(F.col("titleType") != "\\N", F.col("titleType")))
    families = ingest_current(
        spark, path, specs.TITLES, warehouse, table, "id", checkpoint,
        max_files_per_trigger,
        columns=[F.col("tconst").alias("id"), F.col(specs.SNAPSHOT),
                 family.alias("meta_type")])
    return families.groupBy("meta_type").agg(F.count(F.lit(1)).alias("nb_record"))


def stream_family_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Title counts per family, maintained from the streamed deliveries."""
    wh = Warehouse.fresh(spark, "stream_family_counts")
    return maintain_family_counts(spark, raw_path(source_dir, specs.TITLES), wh)
