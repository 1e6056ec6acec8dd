"""Filmographies: every title that a person is credited on, with what they
did and played there.

Credits are grouped by person and title, so a person with a large share of
all credits is spread over every task, and names are looked up with a salted
join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import specs
from marquee.functions.decode import NULL_MARKER, unmark
from marquee.operators.current import latest_per_key
from marquee.operators.skew import hot_keys, salted_join
from marquee.plans import reports
from marquee.sources.raw import read_raw
from marquee.warehouse import Warehouse


def filmography_rows(credits: DataFrame, persons: DataFrame, titles: DataFrame,
                     ratings: DataFrame, hot: Sequence[str] = ()) -> DataFrame:
    """One row per person and title of the current raw ``credits``; ``hot``
    names people whose rows are to be spread in the look-up of names.

    People and titles that the other tables do not know keep their row, with
    nulls.  Categories and character names are distinct and sorted.
    """
    names = F.flatten(F.collect_list(reports.listed_names(F.col("characters"))))
    works = (credits.where(F.col("nconst").isNotNull()
                           & (F.col("nconst") != NULL_MARKER))
                    .groupBy(F.col("nconst").alias("person_id"),
                             F.col("tconst").alias("movie_id"))
                    .agg(F.sort_array(F.collect_set(unmark(F.col("category"))))
                          .alias("categories"),
                         F.sort_array(F.array_distinct(
                             F.filter(names, lambda n: n.isNotNull())))
                          .alias("characters")))
    films = titles.select(F.col("id").alias("movie_id"), "primaryTitle", "startYear")
    scores = ratings.select(F.col("id").alias("movie_id"), "averageRating")
    known = works.join(films, "movie_id", "left").join(scores, "movie_id", "left")
    people = persons.select(F.col("id").alias("person_id"), "name")
    return salted_join(known, people, "person_id", "left", hot).select(
        "person_id", "name", "movie_id", "primaryTitle", "startYear", "categories",
        "characters", "averageRating")


def filmographies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the filmography of every credited person and read it back."""
    raw = read_raw(spark, source_dir, specs.PRINCIPALS)
    rows = filmography_rows(
        latest_per_key(raw, specs.PRINCIPALS.raw_key),
        reports.persons_of(spark, source_dir), reports.titles_of(spark, source_dir),
        reports.ratings_of(spark, source_dir), hot_keys(raw, "nconst"))
    return Warehouse.fresh(spark, "filmographies").write(rows, "filmographies")
