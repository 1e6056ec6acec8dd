"""Teams of people who worked together on several titles.

A team is complete: nobody else was on all of its titles.  Such sets are found one
from another.  A team and one more person leave some of the team's titles, and
everyone who is on all of these joins the new team.  People are taken in order,
and a new team is kept only if nobody earlier in the order had to join it, so
each team is reached once and no list of those already found is needed.

All counting is by Spark aggregation.  Titles are never compared pair by pair, so a
person or team with very many titles costs no more than their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee import specs
from marquee.operators.steps import written
from marquee.plans import loads

_PEOPLE = "array<string>"


def _casts(credits: DataFrame, least_people: int, least_titles: int) -> DataFrame:
    """(movie_id, others) with everyone on a title who can be in a team there.

    Two members of a team share all its titles, so only people with enough frequent
    partners on a title are kept.  Pairs are counted by their hash: two pairs with
    the same one may keep somebody who is in no team, but drop nobody who is.
    """
    on = credits.where(F.col("person_id").isNotNull()).select("movie_id", "person_id").distinct()

    def gathered(people: DataFrame) -> DataFrame:
        return people.groupBy("movie_id").agg(F.array_sort(F.collect_list("person_id")).alias(
            "others")).where(F.size("others") >= least_people)

    casts = gathered(on)
    if least_people < 2:
        return casts
    pairs = casts.select("movie_id", "others", F.explode("others").alias("a")).select(
        "movie_id", "a", F.explode(F.filter("others", lambda p: p > F.col("a"))).alias("b"))
    frequent = pairs.withColumn("pair", F.xxhash64("a", "b")).withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy("pair"))).where(F.col("n") >= least_titles)
    partners = frequent.select("movie_id", F.explode(F.array("a", "b")).alias("person_id")).groupBy(
        "movie_id", "person_id").agg(F.count(F.lit(1)).alias("n"))
    return gathered(partners.where(F.col("n") >= least_people - 1))


def _extended(teams: DataFrame, least_people: int, least_titles: int) -> DataFrame:
    """The teams reached from ``teams`` by one more person, a row for each title."""
    steps = teams.where(F.size("team") + F.size("others") >= least_people).select(
        "team", "movie_id", "others",
        F.explode(F.filter("others", lambda p: p > F.col("last"))).alias("added"))
    shared = steps.select("team", "added", F.explode("others").alias("person")).groupBy(
        "team", "added", "person").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= least_titles)
    # the one added is on all titles that are left
    size = shared.where("person = added").select("team", "added", F.col("n").alias("titles"))
    joining = shared.join(size, ["team", "added"]).where("n = titles").groupBy(
        "team", "added").agg(F.array_sort(F.collect_list("person")).alias("joined")).where(
        F.element_at("joined", 1) == F.col("added"))
    return steps.join(joining, ["team", "added"]).select(
        F.array_sort(F.concat("team", "joined")).alias("team"), F.col("added").alias("last"),
        "movie_id", F.array_except("others", "joined").alias("others"))


def teams_of(credits: DataFrame, least_people: int = 3, least_titles: int = 2) -> DataFrame:
    """All teams of at least ``least_people`` with at least ``least_titles`` titles.

    The number of steps is at most that of people on a title.  Each is written, so a
    lost executor costs the current one only.
    """
    casts = written(_casts(credits, least_people, least_titles), "casts")
    total = casts.count()
    # people on every title belong to the first team, which may be empty
    always = [r[0] for r in casts.select(F.explode("others").alias("p")).groupBy("p").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") == total).collect()]
    first = F.array(*map(F.lit, sorted(always))).cast(_PEOPLE)
    steps = [written(casts.select(first.alias("team"), F.lit("").alias("last"), "movie_id",
                                  F.array_except("others", first).alias("others")), "teams")]
    while not steps[-1].isEmpty():
        steps.append(written(_extended(steps[-1], least_people, least_titles), "teams"))
    rows = steps[0]
    for step in steps[1:-1]:
        rows = rows.unionByName(step)
    return rows.where(F.size("team") >= least_people).groupBy("team").agg(
        F.array_sort(F.collect_list("movie_id")).alias("movie_ids")).where(
        F.size("movie_ids") >= least_titles).select(
        F.col("team").alias("person_ids"), F.size("team").cast("long").alias("nb_people"),
        "movie_ids", F.size("movie_ids").cast("long").alias("nb_titles"))


def recurring_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teams of three or more people who worked together on several titles, with
    these titles."""
    return teams_of(loads.current_table(spark, source_dir, specs.PRINCIPALS))
