"""Current record per key from a delivery history.

A delivery history holds, for each key, one row per delivery that carried the
key; the current record is the row with the latest delivery time.  Rows equal
in key and delivery time are exact copies, so any of them may be kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.specs import SNAPSHOT


def latest_per_key(df: DataFrame, keys: Sequence[str], ts: str = SNAPSHOT,
                   as_of: Column | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``ts``.

    Planned as ``row_number() = 1`` over a window partitioned by the key.
    Spark inserts a partial group limit below the shuffle, so each map task
    sends at most one row per key it holds and the exchange carries one row
    per key and task rather than the whole history.  With ``as_of`` only
    rows delivered at or before that instant are considered.
    """
    if as_of is not None:
        df = df.where(F.col(ts) <= as_of)
    w = (Window.partitionBy(*[F.col(f"`{k}`") for k in keys])
               .orderBy(F.col(ts).desc()))
    return (df.withColumn("__rn", F.row_number().over(w))
              .where(F.col("__rn") == 1)
              .drop("__rn"))


def distinct_versions(df: DataFrame, keys: Sequence[str],
                      ts: str = SNAPSHOT) -> DataFrame:
    """One row per (key, ``ts``); copies within a delivery collapse."""
    return df.dropDuplicates([*keys, ts])
