"""Distributed dense numbering of sorted values.

A global ``row_number()`` without a partition moves every row to one task.
Here the rows are range-partitioned and sorted, each partition numbers its
own rows, and a table of per-partition row counts (one row per partition,
so its size is bounded by the partition count, not the data) supplies each
partition's starting offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_sorted(df: DataFrame, order_col: str, id_col: str,
                  start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbering rows ``start, start+1, ...`` in ascending
    binary (code-point) order of ``order_col``.  Ties get distinct numbers
    in no particular order, so pass distinct values for a dense dimension.
    """
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    ranged = (df.repartitionByRange(n, F.col(order_col))
                .withColumn("__part", F.spark_partition_id()))
    local = ranged.withColumn(
        "__local",
        F.row_number().over(Window.partitionBy("__part").orderBy(order_col)))
    sizes = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.withColumn(
        "__offset",
        F.sum("__size").over(Window.orderBy("__part").rowsBetween(
            Window.unboundedPreceding, -1))).fillna(0, ["__offset"])
    return (local.join(F.broadcast(offsets.select("__part", "__offset")),
                       "__part")
                 .withColumn(id_col, (F.col("__offset") + F.col("__local")
                                      + F.lit(start - 1)).cast("int"))
                 .drop("__part", "__local", "__offset"))
