"""Titles and their ratings over time: a joint timeline of both delivery
histories, and the weekly chart of votes gained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee import specs
from marquee.functions.decode import decode_field
from marquee.operators.current import latest_per_key
from marquee.operators.steps import written
from marquee.plans.reports import top_k
from marquee.sources.raw import read_raw

DETAILS = ("type", "primaryTitle", "startYear")
RATING = ("averageRating", "numVotes")


def joint_timeline(raw_titles: DataFrame, raw_ratings: DataFrame) -> DataFrame:
    """One row per title and moment of a delivery of either kind, with the details
    and the rating that held from then on.

    Each delivery's fields travel as one value, so a field that is null in the
    latest delivery is not filled from an older one.  Rows are shuffled once, by
    title; a title has at most one row per delivery.
    """
    def deliveries(raw: DataFrame, spec: specs.TableSpec, fields, name: str) -> DataFrame:
        return raw.select(F.col("tconst").alias("id"), F.col(specs.SNAPSHOT).alias("valid_from"),
                          F.struct(*[decode_field(spec.field(f)) for f in fields]).alias(name))

    both = deliveries(raw_titles, specs.TITLES, DETAILS, "details").unionByName(
        deliveries(raw_ratings, specs.RATINGS, RATING, "rating"), allowMissingColumns=True)
    moments = both.repartition("id").groupBy("id", "valid_from").agg(
        F.any_value("details", True).alias("details"), F.any_value("rating", True).alias("rating"))
    title = Window.partitionBy("id").orderBy("valid_from")
    so_far = title.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return moments.withColumns({
        "valid_to": F.lead("valid_from").over(title),
        "details": F.last("details", True).over(so_far),
        "rating": F.last("rating", True).over(so_far)}).where(
        F.col("details").isNotNull()).select(
        "id", "valid_from", "valid_to", "details.*", "rating.*")


def title_rating_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every title's details and rating as they stood together after each
    delivery of either."""
    return joint_timeline(read_raw(spark, source_dir, specs.TITLES),
                          read_raw(spark, source_dir, specs.RATINGS))


def weekly_gains(raw_ratings: DataFrame) -> DataFrame:
    """(week, id, votes_gained) for every week after the first in which a title
    was delivered.  In other weeks it gains nothing."""
    # days in UTC, whatever time zone the session shows
    day = F.date_from_unix_date(F.floor(F.unix_seconds(specs.SNAPSHOT) / 86400).cast("int"))
    rows = raw_ratings.select(
        F.col("tconst").alias("id"), F.col(specs.SNAPSHOT),
        F.date_sub(day, F.weekday(day)).alias("week"),
        decode_field(specs.RATINGS.field("numVotes"))).where(F.col("numVotes").isNotNull())
    ends = rows.repartition("id").groupBy("id", "week").agg(
        F.max_by("numVotes", specs.SNAPSHOT).cast("long").alias("votes"))
    before = F.lag("votes", 1, 0).over(Window.partitionBy("id").orderBy("week"))
    first = rows.agg(F.min("week").alias("first"))
    return ends.withColumn("votes_gained", F.col("votes") - before).join(
        F.broadcast(first), F.col("week") > F.col("first")).select("week", "id", "votes_gained")


def vote_charts(raw_ratings: DataFrame, raw_titles: DataFrame, places: int = 100) -> DataFrame:
    """The ``places`` titles that gained the most votes, for each week.

    Only charts, which hold ``places`` rows a week, are joined with titles.
    """
    gained = weekly_gains(raw_ratings).where(F.col("votes_gained") > 0)
    chart = written(top_k(gained, ["week"], [F.desc("votes_gained"), F.asc("id")], places),
                    "charts")
    title = Window.partitionBy("id").orderBy("week")
    follows = F.lag("week").over(title) == F.date_sub("week", 7)
    history = chart.withColumns({
        "previous_rank": F.when(follows, F.lag("rank").over(title)),
        "weeks_on_chart": F.row_number().over(title).cast("long")})
    listed = raw_titles.join(chart.select(F.col("id").alias("tconst")).distinct(),
                             "tconst", "left_semi")
    names = latest_per_key(listed, ["tconst"]).select(
        F.col("tconst").alias("id"), decode_field(specs.TITLES.field("primaryTitle")))
    return history.join(names, "id", "left").select(
        "week", "rank", "id", "primaryTitle", "votes_gained", "previous_rank", "weeks_on_chart")


def weekly_vote_chart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly charts of the hundred titles that gained the most votes, with last
    week's place and the weeks on the chart."""
    return vote_charts(read_raw(spark, source_dir, specs.RATINGS),
                       read_raw(spark, source_dir, specs.TITLES))
