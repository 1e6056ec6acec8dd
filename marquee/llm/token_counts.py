"""Token counts of texts under a byte-level vocabulary, in Spark expressions.

A text is cut into words and signs as the vocabulary does it.  Most of them are
one token.  The others are counted once each, however often they occur: their
bytes are rows, and neighbours merge in the order of their ranks.
"""

from __future__ import annotations

import base64

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.packing import SPLIT
from marquee.operators.skew import hot_keys, salted_join
from marquee.operators.steps import written


def vocabulary(spark: SparkSession, rank_file: str) -> DataFrame:
    """(token, rank) of a file of ranks.  Its size is that of the vocabulary,
    so it can be broadcast."""
    with open(rank_file, "rb") as lines:
        ranks = [(base64.b64decode(token), int(rank))
                 for token, rank in map(bytes.split, lines)]
    return spark.createDataFrame(ranks, "token binary, rank int")


def merged_sizes(words: DataFrame, ranks: DataFrame, rounds: int = 8) -> DataFrame:
    """(word, size): the number of tokens of each distinct binary ``word``.

    A pair of neighbours merges when both pairs beside it rank later, since no
    later merge can come before it; so all such pairs of a word merge in one
    round.  Words that need more than ``rounds`` keep the parts they have
    then, which are never fewer than their tokens.
    """
    place = Window.partitionBy("word").orderBy("at")
    pairs = F.broadcast(ranks.select(F.col("token").alias("pair"), "rank"))
    last = F.lit(2 ** 31 - 1)
    parts = words.select("word", F.explode(F.sequence(
        F.lit(1), F.octet_length("word"))).alias("at")).select(
        "word", "at", F.expr("substring(word, at, 1)").alias("part"))
    for _ in range(rounds):
        ranked = parts.withColumn("pair", F.concat(
            "part", F.lead("part").over(place))).join(pairs, "pair", "left")
        near = ranked.select("word", "at", "part", "pair", *[
            F.coalesce(F.lag("rank", k).over(place), last).alias(name)
            for name, k in (("before", 2), ("left", 1), ("own", 0), ("right", -1))])
        taken = (F.col("left") < F.col("before")) & (F.col("left") <= F.col("own"))
        merges = (F.col("own") < F.col("left")) & (F.col("own") <= F.col("right"))
        parts = near.where(~taken).select(
            "word", "at", F.when(merges, F.col("pair")).otherwise(F.col("part")).alias("part"))
    return parts.groupBy("word").agg(F.count(F.lit(1)).alias("size"))


def with_token_counts(df: DataFrame, text: Column, ranks: DataFrame,
                      longest: int = 64) -> DataFrame:
    """``df`` with the number of tokens of ``text`` as ``tokens`` (0 for null
    and empty texts); a column of that name is replaced.

    The count is exact for all but rare long words and never too low.  Words
    of more than ``longest`` bytes count as their bytes.
    """
    pattern = F.lit(f"(?U){SPLIT}")
    rows = written(df.withColumn("__row", F.monotonically_increasing_id()), "texts")
    words = rows.select("__row", F.explode(F.regexp_extract_all(text, pattern, F.lit(0))
                                           .cast("array<binary>")).alias("word"))
    single = F.broadcast(ranks.select(F.col("token").alias("word")))
    others = written(words.join(single, "word", "left_anti"), "words")
    sizes = written(merged_sizes(others.where(F.octet_length("word") <= longest)
                                       .select("word").distinct(), ranks), "word-sizes")
    more = salted_join(others, sizes, "word", "left", hot_keys(others, "word")).groupBy(
        "__row").agg(F.sum(F.coalesce("size", F.octet_length("word")) - 1).alias("__more"))
    return rows.join(more, "__row", "left").withColumn("tokens", F.coalesce(
        F.regexp_count(text, pattern) + F.coalesce("__more", F.lit(0)), F.lit(0))).drop(
        "__row", "__more")
