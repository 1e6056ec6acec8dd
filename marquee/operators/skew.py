"""Joins that stay balanced when one key carries a large share of the rows.

A lookup join (many rows per key on one side, at most a few on the other)
sends every row of a key to one task.  When a key holds, say, a third of
all credits, that task does a third of the work.  ``salted_join`` finds the
hot keys first with a distributed count (a key is hot when it holds at
least ``share`` of the rows, so there are at most ``1 / share`` of them and
the list handed to the plan is bounded), spreads the rows of hot keys over
``salts`` sub-keys (as many as there are shuffle partitions, 32 at least), and replicates only the lookup rows of hot keys once per
sub-key.  Rows of other keys join as usual.  Inner, left, semi and anti
joins keep their meaning: each row of the large side meets exactly one
replica of its lookup rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

SALT = "__salt"


def _tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_keys(df: DataFrame, key: str, share: float | None = None,
             min_rows: int = 1) -> list:
    """Non-null values of ``key`` holding at least ``share`` of the rows
    (and at least ``min_rows``); at most ``1 / share`` values.  By default a
    key is hot when it outweighs the mean shuffle partition, or holds 1 % of
    the rows.  One job reads the key column once."""
    share = share or min(0.01, 1 / _tasks(df))
    counted = Observation(f"rows_{uuid.uuid4().hex}")
    rows = (df.where(F.col(key).isNotNull())
              .groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
              .observe(counted, F.sum("__n").alias("total"))
              .orderBy(F.desc("__n")).limit(int(1 / share) + 1).collect())
    threshold = max(min_rows, share * (counted.get["total"] or 0))
    return [r[0] for r in rows if r["__n"] >= threshold]


def salted_join(big: DataFrame, lookup: DataFrame, key: str, how: str = "inner",
                hot: Sequence | None = None, salts: int | None = None,
                big_key: str | None = None) -> DataFrame:
    """Join ``big`` to ``lookup`` on ``key`` (``big_key`` on the large side
    when it is named differently), spreading the hot keys' rows."""
    left_key = big_key or key
    if not hot:
        if big_key and big_key != key:
            return big.join(lookup, big[left_key] == lookup[key], how)
        return big.join(lookup, key, how)
    hot = list(hot)
    salts = salts or max(32, _tasks(big))
    spread = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in big.columns]),
                    F.lit(salts))
    big_s = big.withColumn(
        SALT, F.when(F.col(left_key).isin(hot), spread).otherwise(F.lit(0)))
    zero = F.lit(0).cast("long")
    copies = F.when(F.col(key).isin(hot),
                    F.sequence(zero, F.lit(salts - 1).cast("long"))).otherwise(
                        F.array(zero))
    lookup_s = lookup.withColumn(SALT, F.explode(copies))
    big_s = big_s.withColumn(SALT, F.col(SALT).cast("long"))
    if big_key and big_key != key:
        cond = (big_s[left_key] == lookup_s[key]) & (
            big_s[SALT] == lookup_s[SALT])
        out = big_s.join(lookup_s, cond, how)
        if how in ("left_semi", "left_anti"):
            return out.drop(SALT)
        return out.drop(big_s[SALT]).drop(lookup_s[SALT])
    return big_s.join(lookup_s, [key, SALT], how).drop(SALT)
