"""Ranked search for titles by any of their names.

A name is scored by the words it shares with the search text: a rare word counts
more, a repeated one a little more, and a word in a short name more than in a
long one (the BM25 formula).  A title has the score of its best name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee import specs
from marquee.functions.text import fold, tokens
from marquee.operators.steps import written
from marquee.plans import loads
from marquee.plans.reports import top_k

SEARCH_TEXTS = ("the last house", "LOVE & Time", "Noël", "映画", "girl", "?!")
#: How soon repeated words stop counting, and how much the length of a name matters.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def title_names(titles: DataFrame, akas: DataFrame) -> DataFrame:
    """(id, words) for each distinct name of each title."""
    own = titles.select("id", F.explode(F.array("primaryTitle", "originalTitle")).alias("name"))
    other = akas.select(F.col("movie_id").alias("id"), F.col("title").alias("name")).join(
        titles.select("id"), "id", "left_semi")
    names = own.unionByName(other).where(F.col("name").isNotNull()).distinct()
    return names.select("id", tokens(fold("name")).alias("words"))


def search(names: DataFrame, titles: DataFrame, ratings: DataFrame,
           texts: Sequence[str], best: int = 10) -> DataFrame:
    """The ``best`` titles for each of ``texts``; among equal scores those with more
    votes come first.

    Only names that share a word with a search text are scored.  Votes are looked
    up for the titles that can still be among the best.
    """
    spark = names.sparkSession
    names = written(names, "names")
    texts = spark.createDataFrame([(t,) for t in dict.fromkeys(texts)], "search_text string")
    wanted = written(texts.select("search_text", F.explode(F.array_distinct(
        tokens(fold("search_text")))).alias("word")), "searches")
    total, mean = names.agg(F.count(F.lit(1)), F.avg(F.size("words"))).first()
    words = wanted.select("word").distinct()
    found = written(
        names.withColumns({"length": F.size("words"), "name": F.monotonically_increasing_id()})
             .select("id", "name", "length", F.explode("words").alias("word"))
             .join(words, "word", "left_semi")
             .groupBy("id", "name", "length", "word").agg(F.count(F.lit(1)).alias("times")),
        "matches")
    holding = found.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (F.lit(total) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    shortness = (1 - LENGTH_WEIGHT) + LENGTH_WEIGHT * F.col("length") / F.lit(mean or 1.0)
    gain = rarity * (SATURATION + 1) * F.col("times") / (
        F.col("times") + SATURATION * shortness)
    scored = (found.join(wanted.join(holding, "word"), "word")
                   .groupBy("search_text", "id", "name").agg(F.sum(gain).alias("score"))
                   .groupBy("search_text", "id").agg(F.round(F.max("score"), 6).alias("score"))
                   .where(F.col("score") > 0))
    place = F.rank().over(Window.partitionBy("search_text").orderBy(F.desc("score")))
    likely = scored.withColumn("place", place).where(F.col("place") <= best).drop("place")
    votes = likely.join(ratings.select("id", "numVotes"), "id", "left")
    ranked = top_k(votes, ["search_text"], [
        F.desc("score"), F.desc_nulls_last("numVotes"), F.asc("id")], best)
    return ranked.join(titles.select("id", "primaryTitle"), "id").select(
        "search_text", "rank", "id", "primaryTitle", "score")


def search_titles(spark: SparkSession, source_dir: str,
                  texts: Sequence[str] = SEARCH_TEXTS) -> DataFrame:
    """The ten titles whose names match each search text best."""
    titles, akas, ratings = (loads.current_table(spark, source_dir, spec)
                             for spec in (specs.TITLES, specs.AKAS, specs.RATINGS))
    return search(title_names(titles, akas), titles, ratings, texts)
