"""Name and title matching: duplicate person candidates and a word index of
titles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import specs
from marquee.functions.text import fold, fold_name, match_key, tokens
from marquee.plans import loads


def duplicate_candidates(persons: DataFrame) -> DataFrame:
    """Groups of distinct person ids sharing a normalised name and birth
    year.  The normalised key is computed once per person; grouping and the
    per-group id list are built-in aggregates (a group holds only the ids of
    one name and year)."""
    keyed = (persons.where(F.col("name").isNotNull()
                           & F.col("birthYear").isNotNull())
                    .select(fold_name("name").alias("norm_name"), "birthYear",
                            "id"))
    groups = keyed.groupBy("norm_name", "birthYear").agg(
        F.count_distinct("id").alias("nb_persons"),
        F.array_sort(F.collect_set("id")).alias("person_ids"))
    return groups.where(F.col("nb_persons") >= 2)


def duplicate_person_candidates(spark: SparkSession,
                                source_dir: str) -> DataFrame:
    """Person ids that look like one person: same normalised name and year."""
    persons = loads.current_table(spark, source_dir, specs.PERSONS)
    return duplicate_candidates(persons)


def word_index(titles: DataFrame, akas: DataFrame) -> DataFrame:
    """Distinct (token, title id) over primary, original and alternative
    titles."""
    texts = (titles.select("id", F.col("primaryTitle").alias("text"))
                   .unionByName(titles.select("id",
                                              F.col("originalTitle").alias("text")))
                   .unionByName(akas.select(F.col("movie_id").alias("id"),
                                            F.col("title").alias("text"))))
    words = texts.where(F.col("text").isNotNull()).select(
        F.explode(tokens(fold("text"))).alias("token"), "id")
    return words.where(F.col("token") != "").distinct()


def title_search_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word index from normalised title words to the titles containing them."""
    titles = loads.current_table(spark, source_dir, specs.TITLES)
    akas = loads.current_table(spark, source_dir, specs.AKAS)
    return word_index(titles, akas)


def aka_links(akas: DataFrame, titles: DataFrame,
              max_edit_share: float = 0.15) -> DataFrame:
    """Each alternative title linked to its work's own titles.

    ``link`` is 'same' when its match key equals the key of the work's
    primary or original title, 'close' when the edit distance between keys
    is at most ``max_edit_share`` of the longer key (at least one edit), and
    'different' otherwise (a translation or another name).  Titles of a work
    that is not in ``titles`` are 'unknown work'.  The comparison stays within one title id, so the join is keyed by title."""
    work = titles.select(F.col("id").alias("movie_id"),
                         match_key("primaryTitle").alias("__k1"),
                         match_key("originalTitle").alias("__k2"),
                         F.lit(True).alias("__known"))
    rows = (akas.where(F.col("title").isNotNull())
                .select("movie_id", "ordering", "title",
                        match_key("title").alias("match_key"))
                .join(work, "movie_id", "left"))

    def dist(other: str) -> Column:
        return F.when(F.col(other).isNotNull(),
                      F.levenshtein("match_key", other))

    distance = F.least(dist("__k1"), dist("__k2"))
    longest = F.greatest(F.length("match_key"),
                         F.coalesce(F.length("__k1"), F.lit(0)),
                         F.coalesce(F.length("__k2"), F.lit(0)))
    allowed = F.greatest(F.lit(1), F.floor(longest * max_edit_share))
    link = (F.when(F.col("__known").isNull(), "unknown work")
             .when(distance == 0, "same")
             .when(distance <= allowed, "close")
             .otherwise("different"))
    return rows.select("movie_id", "ordering", "title", "match_key",
                       link.alias("link"),
                       distance.cast("int").alias("edit_distance"))


def fuzzy_aka_title_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alternative titles linked to their work's titles across spelling,
    accent and transliteration differences."""
    akas = loads.current_table(spark, source_dir, specs.AKAS)
    titles = loads.current_table(spark, source_dir, specs.TITLES)
    return aka_links(akas, titles)
