"""Catalogue reports.

Each report is a pure function of typed DataFrames (so it can run on stored
tables or on freshly decoded dumps) plus a job of ``(spark, source_dir)``
that decodes the current records it needs.

Credits are heavily skewed: one person holds about a tenth of all credit
rows, one series is the parent of a few percent of all episodes and one
genre dominates the genre lists.  Reports therefore aggregate before they
join on a person id, let partial aggregates collapse hot groups on the map
side, and rank top-k lists with a window limit that Spark applies partially
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee import specs
from marquee.functions.family import SERIES_TYPES
from marquee.operators.current import latest_per_key
from marquee.operators.skew import hot_keys, salted_join
from marquee.plans import loads
from marquee.plans.curate import classify
from marquee.sources.raw import read_raw

FLAGSHIP_YEARS = (2012, 2022)


def _count() -> Column:
    return F.count(F.lit(1))


# -- inputs -----------------------------------------------------------------

def titles_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return loads.current_table(spark, source_dir, specs.TITLES)


def curated_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return classify(titles_of(spark, source_dir))


def ratings_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return loads.current_table(spark, source_dir, specs.RATINGS)


def persons_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return loads.current_table(spark, source_dir, specs.PERSONS)


def crew_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return loads.current_table(spark, source_dir, specs.CREW)


def principals_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return loads.current_table(spark, source_dir, specs.PRINCIPALS)


def episodes_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return loads.current_table(spark, source_dir, specs.EPISODES)


def akas_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return loads.current_table(spark, source_dir, specs.AKAS)


# -- grouped counts by type, family and year -----------------------------------

def count_per_type(titles: DataFrame) -> DataFrame:
    return titles.groupBy("type").agg(_count().alias("nb_record"))


def count_per_family(curated: DataFrame) -> DataFrame:
    return curated.groupBy("meta_type").agg(_count().alias("nb_record"))


def count_films_per_year(curated: DataFrame, family: str = "movie") -> DataFrame:
    return (curated.where(F.col("meta_type") == family)
                   .groupBy("startYear").agg(_count().alias("nb_record")))


def recent_films(curated: DataFrame, years=FLAGSHIP_YEARS,
                 family: str = "movie") -> DataFrame:
    lo, hi = years
    return (curated.where((F.col("meta_type") == family)
                          & F.col("startYear").between(lo, hi))
                   .select("id", "startYear"))


def count_films_per_year_and_genre(curated: DataFrame, bridge: DataFrame,
                                   years=FLAGSHIP_YEARS,
                                   family: str = "movie") -> DataFrame:
    """Films of the family per start year and genre, joined to the stored
    bridge on id.  The family filter prunes partitions of the curated table
    and the year range is pushed into the scan."""
    return (recent_films(curated, years, family).join(bridge, "id")
            .groupBy("startYear", "genre").agg(_count().alias("nb_record")))


def count_films_per_year_and_genre_direct(curated: DataFrame,
                                          years=FLAGSHIP_YEARS,
                                          family: str = "movie") -> DataFrame:
    """Same counts when the bridge is not stored: each bridge row of a
    title is an item of that title's own list and ids are unique, so
    exploding the filtered titles equals joining them to the bridge,
    without the join's shuffle."""
    lo, hi = years
    films = curated.where((F.col("meta_type") == family)
                          & F.col("startYear").between(lo, hi))
    return (films.select("startYear", F.explode("genres").alias("genre"))
                 .groupBy("startYear", "genre")
                 .agg(_count().alias("nb_record")))


def titles_per_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current titles per raw title type, values compared exactly."""
    return count_per_type(titles_of(spark, source_dir))


def titles_per_family(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current titles per family."""
    return count_per_family(curated_of(spark, source_dir))


def films_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movie-family titles per start year; a null year is its own group."""
    return count_films_per_year(curated_of(spark, source_dir))


def films_per_year_and_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movie-family titles per start year (2012-2022) and genre."""
    return count_films_per_year_and_genre_direct(curated_of(spark, source_dir))


# -- ratings -------------------------------------------------------------------

def rated(curated: DataFrame, ratings: DataFrame) -> DataFrame:
    return curated.join(ratings.drop("snapshot_ts"), "id")


def ratings_by_family_decade(curated: DataFrame,
                             ratings: DataFrame) -> DataFrame:
    rows = rated(curated, ratings).where(
        F.col("startYear").isNotNull() & F.col("averageRating").isNotNull()
        & F.col("numVotes").isNotNull())
    decade = (F.floor(F.col("startYear") / 10) * 10).cast("int")
    votes = F.col("numVotes").cast("bigint")
    weighted = F.col("averageRating").cast("double") * votes
    out = (rows.groupBy("meta_type", decade.alias("decade"))
               .agg(_count().alias("nb_titles"),
                    F.sum(votes).alias("total_votes"),
                    F.sum(weighted).alias("__weighted")))
    return out.select(
        "meta_type", "decade", "nb_titles", "total_votes",
        F.when(F.col("total_votes") != 0,
               F.col("__weighted") / F.col("total_votes"))
         .alias("weighted_rating"))


def ratings_by_family_and_decade(spark: SparkSession,
                                 source_dir: str) -> DataFrame:
    """Vote-weighted mean rating and total votes per family and decade."""
    return ratings_by_family_decade(curated_of(spark, source_dir),
                                    ratings_of(spark, source_dir))


def top_k(df: DataFrame, group: list[str], order: list[Column],
          k: int) -> DataFrame:
    """Rows ranked 1..k within each group.  The filter on ``row_number``
    lets Spark insert a partial group limit before the shuffle, so a group
    holding a large share of rows sends only k rows per map task."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn("rank", F.row_number().over(w))
              .where(F.col("rank") <= k))


def top_voted_per_genre(titles: DataFrame, ratings: DataFrame,
                        k: int = 10) -> DataFrame:
    members = (titles.select("id", "primaryTitle",
                             F.explode(F.array_distinct("genres")).alias("genre"))
                     .where(F.col("genre").isNotNull() & (F.col("genre") != "")))
    votes = ratings.where(F.col("numVotes").isNotNull()).select("id", "numVotes")
    ranked = top_k(members.join(votes, "id"), ["genre"],
                   [F.col("numVotes").desc(), F.col("id").asc()], k)
    return ranked.select("genre", "rank", "id", "primaryTitle", "numVotes")


def top_voted_titles_per_genre(spark: SparkSession,
                               source_dir: str) -> DataFrame:
    """The ten most-voted current titles of each genre."""
    return top_voted_per_genre(titles_of(spark, source_dir),
                               ratings_of(spark, source_dir))


def top_voted_films(curated: DataFrame, ratings: DataFrame,
                    k: int = 5) -> DataFrame:
    films = curated.where((F.col("meta_type") == "movie")
                          & F.col("startYear").isNotNull()).select(
        "id", "startYear", "primaryTitle")
    votes = ratings.where(F.col("numVotes").isNotNull()).select(
        "id", "numVotes", "averageRating")
    ranked = top_k(films.join(votes, "id"), ["startYear"],
                   [F.col("numVotes").desc(), F.col("id").asc()], k)
    return ranked.select("startYear", "rank", "id", "primaryTitle",
                         "numVotes", "averageRating")


def top_voted_films_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five most-voted movie-family titles of each start year."""
    return top_voted_films(curated_of(spark, source_dir),
                           ratings_of(spark, source_dir))


def missing_ratings_per_family(curated: DataFrame,
                               ratings: DataFrame) -> DataFrame:
    ids = ratings.select(F.col("id").alias("__rid")).distinct()
    flagged = curated.join(ids, curated["id"] == ids["__rid"], "left")
    out = flagged.groupBy("meta_type").agg(
        _count().alias("nb_titles"),
        F.count("__rid").alias("nb_rated"))
    return out.withColumn("nb_unrated", F.col("nb_titles") - F.col("nb_rated"))


def missing_ratings_by_family(spark: SparkSession,
                              source_dir: str) -> DataFrame:
    """Per family, current titles with and without a rating."""
    return missing_ratings_per_family(curated_of(spark, source_dir),
                                      ratings_of(spark, source_dir))


def rated_share_per_decade(curated: DataFrame, ratings: DataFrame) -> DataFrame:
    ids = ratings.select(F.col("id").alias("__rid")).distinct()
    decade = (F.floor(F.col("startYear") / 10) * 10).cast("int")
    out = (curated.join(ids, curated["id"] == ids["__rid"], "left")
                  .groupBy(decade.alias("decade"), "meta_type")
                  .agg(_count().alias("nb_titles"), F.count("__rid").alias("nb_rated")))
    return out.withColumn("rated_share", F.col("nb_rated") / F.col("nb_titles"))


def titles_by_decade_and_family(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles per release decade and family, and the share of them rated."""
    return rated_share_per_decade(curated_of(spark, source_dir),
                                  ratings_of(spark, source_dir))


def best_rated_films(curated: DataFrame, ratings: DataFrame, k: int = 250,
                     m: int = 100) -> DataFrame:
    """The ``k`` films of the highest score: their rating, drawn towards the
    mean of all films as if ``m`` more votes had given that mean."""
    films = rated(curated.where(F.col("meta_type") == "movie"), ratings).where(
        F.col("averageRating").isNotNull() & F.col("numVotes").isNotNull())
    rating = F.col("averageRating").cast("double")
    mean = films.agg(F.avg(rating)).scalar()
    score = (F.col("numVotes") * rating + m * mean) / (F.col("numVotes") + m)
    order = [F.desc("score"), F.desc("numVotes"), F.asc("id")]
    best = films.select("id", "primaryTitle", "startYear", "averageRating", "numVotes",
                        score.alias("score")).orderBy(*order).limit(k)
    # only the k rows chosen are numbered in one task
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "*")


def top_rated_films(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 250 best-rated films by a score that few votes alone cannot raise."""
    return best_rated_films(curated_of(spark, source_dir),
                            ratings_of(spark, source_dir))


def histogram_of_ratings(ratings: DataFrame) -> DataFrame:
    rows = ratings.where(F.col("averageRating").isNotNull())
    return (rows.groupBy(F.floor("averageRating").cast("int").alias("bucket"))
                .agg(_count().alias("nb_titles"),
                     F.coalesce(F.sum(F.col("numVotes").cast("bigint")),
                                F.lit(0).cast("bigint")).alias("total_votes")))


def rating_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current average ratings in whole-point buckets with their votes."""
    return histogram_of_ratings(ratings_of(spark, source_dir))


# -- genres and years -----------------------------------------------------------

def genre_share_of_year(curated: DataFrame) -> DataFrame:
    films = curated.where((F.col("meta_type") == "movie")
                          & F.col("startYear").isNotNull())
    counts = (films.select("startYear", F.explode("genres").alias("genre"))
                   .groupBy("startYear", "genre")
                   .agg(_count().alias("nb_record")))
    per_year = Window.partitionBy("startYear")
    return counts.withColumn(
        "share", F.col("nb_record") / F.sum("nb_record").over(per_year))


def genre_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each genre's share of movie-family genre memberships per year."""
    return genre_share_of_year(curated_of(spark, source_dir))


def rollup_family_year_genre(curated: DataFrame) -> DataFrame:
    members = curated.select("meta_type", "startYear",
                             F.explode("genres").alias("genre"))
    out = (members.rollup("meta_type", "startYear", "genre")
                  .agg(_count().alias("nb_record"),
                       F.grouping_id().alias("__gid")))
    level = F.when(F.col("__gid") == 0, 0).when(F.col("__gid") == 1, 1) \
             .when(F.col("__gid") == 3, 2).otherwise(3)
    return out.select(level.cast("int").alias("level"), "meta_type",
                      "startYear", "genre", "nb_record")


def family_year_genre_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Genre memberships with subtotals by family and year and a total."""
    return rollup_family_year_genre(curated_of(spark, source_dir))


def adult_share_of_year(titles: DataFrame) -> DataFrame:
    out = (titles.where(F.col("startYear").isNotNull())
                 .groupBy("startYear")
                 .agg(_count().alias("nb_titles"),
                      F.count_if(F.col("isAdult")).alias("nb_adult")))
    return out.withColumn("share", F.col("nb_adult") / F.col("nb_titles"))


def adult_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of adult titles among current titles per start year."""
    return adult_share_of_year(titles_of(spark, source_dir))


def genre_pairs(titles: DataFrame) -> DataFrame:
    """Per title, every unordered pair of its distinct non-empty genres
    (a row-local expansion of one short list), counted over titles."""
    genres = F.array_sort(F.array_distinct(F.filter(
        "genres", lambda g: g.isNotNull() & (g != ""))))
    pairs = F.flatten(F.transform(
        genres, lambda a, i: F.transform(
            F.slice(genres, i + 2, F.greatest(F.size(genres), F.lit(1))),
            lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b")))))
    exploded = titles.select(F.explode(pairs).alias("p"))
    return (exploded.groupBy(F.col("p.genre_a").alias("genre_a"),
                             F.col("p.genre_b").alias("genre_b"))
                    .agg(_count().alias("nb_titles")))


def genre_cooccurrence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often two genres appear together on one title."""
    return genre_pairs(titles_of(spark, source_dir))


def runtime_quantiles(curated: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile runtime per family from mergeable
    quantile sketches (rank error 1/accuracy of the group size)."""
    timed = curated.where(F.col("runtimeMinutes").isNotNull())
    q = F.percentile_approx("runtimeMinutes", [0.5, 0.9], accuracy)
    out = timed.groupBy("meta_type").agg(_count().alias("nb_timed"),
                                         q.alias("__q"))
    return out.select("meta_type", "nb_timed",
                      F.col("__q")[0].cast("int").alias("p50"),
                      F.col("__q")[1].cast("int").alias("p90"))


def runtime_quantiles_by_family(spark: SparkSession,
                                source_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile runtime per family."""
    return runtime_quantiles(curated_of(spark, source_dir))


# -- series and episodes -------------------------------------------------------

def episodes_per_season(episodes: DataFrame, titles: DataFrame) -> DataFrame:
    """Episode counts per series and season.  Counting happens before the
    title lookup, so the one very long series is collapsed by partial
    aggregates rather than joined row by row."""
    counts = episodes.groupBy("parent_movie", "seasonNumber").agg(
        _count().alias("nb_episodes"),
        F.min("episodeNumber").alias("min_episode"),
        F.max("episodeNumber").alias("max_episode"))
    names = titles.select(F.col("id").alias("parent_movie"),
                          F.col("primaryTitle").alias("series_title"))
    return counts.join(names, "parent_movie", "left")


def episodes_per_series_season(spark: SparkSession,
                               source_dir: str) -> DataFrame:
    """Episodes per series and season, with the series title."""
    return episodes_per_season(episodes_of(spark, source_dir),
                               titles_of(spark, source_dir))


def ratings_per_season(episodes: DataFrame, ratings: DataFrame,
                       titles: DataFrame) -> DataFrame:
    scores = ratings.where(F.col("averageRating").isNotNull()).select(
        F.col("id").alias("movie_id"), F.col("averageRating").cast("double").alias("r"))
    seasons = (episodes.where(F.col("parent_movie").isNotNull()
                              & F.col("seasonNumber").isNotNull())
                       .join(scores, "movie_id").groupBy("parent_movie", "seasonNumber")
                       .agg(_count().alias("nb_rated"), F.avg("r").alias("mean_rating")))
    before = Window.partitionBy("parent_movie").orderBy("seasonNumber")
    series = titles.select(F.col("id").alias("parent_movie"),
                           F.col("primaryTitle").alias("series_title"))
    return (seasons.withColumn("previous_rating", F.lag("mean_rating").over(before))
                   .join(series, "parent_movie", "left")
                   .select("parent_movie", "seasonNumber", "series_title", "nb_rated",
                           "mean_rating", "previous_rating"))


def season_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean episode rating of each season, next to the season before."""
    return ratings_per_season(episodes_of(spark, source_dir),
                              ratings_of(spark, source_dir),
                              titles_of(spark, source_dir))


def missing_episode_numbers(episodes: DataFrame) -> DataFrame:
    """Numbers 1..M absent from each season, M its largest number.

    The candidate numbers are generated in blocks that are dealt over all
    tasks, so one very large episode number needs no more memory, and the
    present ones are removed with an anti join keyed by (series, season,
    number)."""
    known = episodes.where(F.col("seasonNumber").isNotNull()
                           & F.col("episodeNumber").isNotNull())
    seasons = (known.groupBy("parent_movie", "seasonNumber")
                    .agg(F.max("episodeNumber").alias("__max"))
                    .where(F.col("__max") >= 1))
    block = 10_000
    blocks = seasons.select(
        "parent_movie", "seasonNumber", "__max", F.explode(F.sequence(
            F.lit(0), ((F.col("__max") - 1) / block).cast("int"))).alias("__block"))
    first = F.col("__block") * block + 1
    candidates = blocks.repartition("parent_movie", "seasonNumber", "__block").select(
        "parent_movie", "seasonNumber", F.explode(F.sequence(
            first, F.least("__max", first + (block - 1)))).alias("episodeNumber"))
    present = known.select(F.col("parent_movie").alias("__p"),
                           F.col("seasonNumber").alias("__s"),
                           F.col("episodeNumber").alias("__e")).distinct()
    # a null parent is a group of its own, so it must match null-safely
    same = (candidates["parent_movie"].eqNullSafe(present["__p"])
            & (candidates["seasonNumber"] == present["__s"])
            & (candidates["episodeNumber"] == present["__e"]))
    return candidates.join(present, same, "left_anti")


def series_episode_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Episode numbers missing inside each season of each series."""
    return missing_episode_numbers(episodes_of(spark, source_dir))


def total_runtime_per_series(episodes: DataFrame,
                             titles: DataFrame) -> DataFrame:
    runtimes = titles.select(F.col("id").alias("movie_id"), "runtimeMinutes")
    rows = episodes.select("movie_id", "parent_movie").join(
        runtimes, "movie_id", "left")
    return rows.groupBy("parent_movie").agg(
        _count().alias("nb_episodes"),
        F.count("runtimeMinutes").alias("nb_timed"),
        F.sum(F.col("runtimeMinutes").cast("bigint")).alias("total_runtime"))


def series_total_runtime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total runtime of each series over its episodes."""
    return total_runtime_per_series(episodes_of(spark, source_dir),
                                    titles_of(spark, source_dir))


def parent_checks(episodes: DataFrame, titles: DataFrame) -> DataFrame:
    """Episodes with an unknown or non-series parent.  The parent lookup is
    a salted join: the one long daily show parents a few percent of all
    episodes, and its rows are spread over several tasks."""
    parents = titles.select(F.col("id").alias("parent_movie"),
                            F.col("type").alias("__ptype"),
                            F.lit(True).alias("__found"))
    rows = salted_join(episodes, parents, "parent_movie", "left",
                       hot=hot_keys(episodes, "parent_movie"))
    unknown = F.col("__found").isNull()
    not_series = ~F.coalesce(F.col("__ptype").isin(list(SERIES_TYPES)),
                             F.lit(False))
    return rows.where(unknown | not_series).select(
        "movie_id", "parent_movie",
        F.when(unknown, "unknown_parent").otherwise("parent_not_series")
         .alias("issue"),
        F.when(~unknown, F.col("__ptype")).alias("parent_type"))


def episode_parent_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Episodes whose parent is unknown or not a series."""
    return parent_checks(episodes_of(spark, source_dir),
                         titles_of(spark, source_dir))


# -- alternative titles ---------------------------------------------------------

def coverage(akas: DataFrame, k: int = 100) -> DataFrame:
    region = F.when(F.col("region").isNotNull() & (F.col("region") != ""),
                    F.col("region"))
    per_title = akas.groupBy("movie_id").agg(
        F.count_distinct(region).alias("nb_regions"),
        _count().alias("nb_akas"))
    order = [F.col("nb_regions").desc(), F.col("nb_akas").desc(),
             F.col("movie_id").asc()]
    best = per_title.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order))
                        .alias("rank"), "movie_id", "nb_regions", "nb_akas")


def localisation_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hundred titles released in the most regions."""
    return coverage(akas_of(spark, source_dir))


def per_region_language(akas: DataFrame) -> DataFrame:
    return akas.groupBy("region", "language").agg(
        _count().alias("nb_akas"),
        F.count_distinct("movie_id").alias("nb_titles"))


def akas_per_region_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alternative titles and titles per region and language."""
    return per_region_language(akas_of(spark, source_dir))


# -- crew ------------------------------------------------------------------

def crew_sizes(crew: DataFrame) -> DataFrame:
    def size_of(c: str) -> Column:
        return F.when(F.col(c).isNotNull(), F.size(c)).cast("int")
    return (crew.groupBy(size_of("directors").alias("nb_directors"),
                         size_of("writers").alias("nb_writers"))
                .agg(_count().alias("nb_titles")))


def crew_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles by number of listed directors and writers."""
    return crew_sizes(crew_of(spark, source_dir))


def directed_and_wrote(crew: DataFrame) -> DataFrame:
    """(title, person) where the person is in both lists; the intersection
    is row-local and already distinct, so no shuffle is needed."""
    both = F.array_intersect("directors", "writers")
    return (crew.select("movie_id", F.explode(both).alias("person_id"))
                .where(F.col("person_id").isNotNull()
                       & (F.col("person_id") != "")))


def director_writer_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """People who both directed and wrote the same title."""
    return directed_and_wrote(crew_of(spark, source_dir))


def career_spans(crew: DataFrame, titles: DataFrame,
                 persons: DataFrame) -> DataFrame:
    directed = (crew.select("movie_id",
                            F.explode("directors").alias("person_id"))
                    .where(F.col("person_id").isNotNull()
                           & (F.col("person_id") != ""))
                    .distinct())
    years = titles.select(F.col("id").alias("movie_id"), "startYear")
    spans = (directed.join(years, "movie_id", "left")
                     .groupBy("person_id")
                     .agg(_count().alias("nb_titles"),
                          F.min("startYear").alias("first_year"),
                          F.max("startYear").alias("last_year")))
    names = persons.select(F.col("id").alias("person_id"), "name")
    return spans.join(names, "person_id", "left").select(
        "person_id", "name", "nb_titles", "first_year", "last_year")


def director_career_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each director's number of titles and first and last start year."""
    return career_spans(crew_of(spark, source_dir),
                        titles_of(spark, source_dir),
                        persons_of(spark, source_dir))


# -- credits ---------------------------------------------------------------

def credit_counts(principals: DataFrame) -> DataFrame:
    """Credits and distinct titles per (person, category).  The distinct
    count is planned as an aggregate keyed by (person, category, title)
    followed by partial counts, so the hot person never lands whole in one
    task."""
    return principals.groupBy("person_id", "category").agg(
        _count().alias("nb_credits"),
        F.count_distinct("movie_id").alias("nb_titles"))


def person_credit_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each person's credits and distinct titles per category."""
    return credit_counts(principals_of(spark, source_dir))


def ages_at_release(principals: DataFrame, persons: DataFrame,
                    titles: DataFrame) -> DataFrame:
    """Age statistics per category.  Credits are first reduced to counts
    per (person, category, start year); only those rows are joined to the
    people table, so the hot person contributes a few rows to that join
    instead of a tenth of all credits."""
    years = titles.where(F.col("startYear").isNotNull()).select(
        F.col("id").alias("movie_id"), "startYear")
    reduced = (principals.join(years, "movie_id")
                         .groupBy("person_id", "category", "startYear")
                         .agg(_count().alias("__n")))
    births = persons.where(F.col("birthYear").isNotNull()).select(
        F.col("id").alias("person_id"), "birthYear")
    aged = reduced.join(births, "person_id").withColumn(
        "__age", F.col("startYear") - F.col("birthYear"))
    out = aged.groupBy("category").agg(
        F.sum("__n").alias("nb_credits"),
        F.min("__age").alias("min_age"),
        F.max("__age").alias("max_age"),
        F.sum(F.col("__age").cast("bigint") * F.col("__n")).alias("__total"))
    return out.select("category", F.col("nb_credits").cast("bigint"),
                      F.col("min_age").cast("int"), F.col("max_age").cast("int"),
                      (F.col("__total") / F.col("nb_credits")).alias("avg_age"))


def age_at_release_by_category(spark: SparkSession,
                               source_dir: str) -> DataFrame:
    """Age of credited people when their titles started, per category."""
    return ages_at_release(principals_of(spark, source_dir),
                           persons_of(spark, source_dir),
                           titles_of(spark, source_dir))


def after_death(principals: DataFrame, persons: DataFrame,
                titles: DataFrame) -> DataFrame:
    """Credits on titles that started after the person's death year.

    Only people with a death year can match, so the people side is filtered
    first.  The person lookup is a salted join, so the credits of a person
    holding a large share of them are spread over several tasks."""
    deaths = persons.where(F.col("deathYear").isNotNull()).select(
        F.col("id").alias("person_id"), "deathYear")
    years = titles.where(F.col("startYear").isNotNull()).select(
        F.col("id").alias("movie_id"), "startYear")
    dated = principals.join(years, "movie_id")
    rows = salted_join(dated, deaths, "person_id",
                       hot=hot_keys(principals, "person_id"))
    return rows.where(F.col("startYear") > F.col("deathYear")).select(
        "movie_id", "ordering", "person_id", "category", "deathYear",
        "startYear")


def credits_after_death(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credits on titles that started after the person's death."""
    return after_death(principals_of(spark, source_dir),
                       persons_of(spark, source_dir),
                       titles_of(spark, source_dir))


def known_for_without_credit(persons: DataFrame,
                             principals: DataFrame) -> DataFrame:
    known = (persons.select(F.col("id").alias("person_id"),
                            F.explode("knownForTitles").alias("movie_id"))
                    .where(F.col("movie_id").isNotNull()).distinct())
    credited = principals.select("person_id", "movie_id")
    return known.join(credited, ["person_id", "movie_id"], "left_anti")


def known_for_not_credited(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known-for titles of a person without a credit row for them."""
    return known_for_without_credit(persons_of(spark, source_dir),
                                    principals_of(spark, source_dir))


#: A JSON array of strings and nothing else.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
STRING_LIST = rf"(?s)^\s*\[\s*(?:{_STRING}\s*(?:,\s*{_STRING}\s*)*+)?\]\s*\z"


def listed_names(characters: Column) -> Column:
    """The names in a characters field, read as the JSON array of strings it
    encodes; null for other text, which names nobody."""
    return F.when(characters.rlike(STRING_LIST),
                  F.from_json(characters, "array<string>"))


def character_names(principals_raw_current: DataFrame) -> DataFrame:
    """Credits and titles per character name."""
    names = listed_names(F.col("characters"))
    rows = principals_raw_current.select(
        "tconst", F.explode(F.array_distinct(names)).alias("character"))
    return (rows.where(F.col("character").isNotNull())
                .groupBy("character")
                .agg(_count().alias("nb_credits"),
                     F.count_distinct("tconst").alias("nb_titles")))


def character_name_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credits and titles per character name."""
    raw = read_raw(spark, source_dir, specs.PRINCIPALS)
    return character_names(latest_per_key(raw, specs.PRINCIPALS.raw_key))


def ordering_gaps(principals: DataFrame) -> DataFrame:
    per_title = principals.groupBy("movie_id").agg(
        _count().alias("nb_credits"),
        F.count_if(F.col("ordering").isNull()).alias("nb_null"),
        F.max("ordering").alias("max_ordering"),
        F.min("ordering").alias("__min"),
        F.count_distinct("ordering").alias("__distinct"))
    clean = ((F.col("nb_null") == 0) & (F.col("__min") == 1)
             & (F.col("max_ordering") == F.col("nb_credits"))
             & (F.col("__distinct") == F.col("nb_credits")))
    return per_title.where(~clean).select("movie_id", "nb_credits", "nb_null",
                                          "max_ordering")


def principals_ordering_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles whose credit positions are not a clean run from 1."""
    return ordering_gaps(principals_of(spark, source_dir))


def genre_profile(principals: DataFrame, titles: DataFrame) -> DataFrame:
    """Distinct titles per (person, genre).  The join is keyed by title
    (a title has at most a handful of credits and genres); the count per
    person then runs as partial aggregates, so the hot person is complete
    without one task holding all of their rows."""
    genres = (titles.select(F.col("id").alias("movie_id"),
                            F.explode(F.array_distinct("genres")).alias("genre"))
                    .where(F.col("genre").isNotNull() & (F.col("genre") != "")))
    credited = (principals.where(F.col("person_id").isNotNull())
                          .select("movie_id", "person_id").distinct())
    return (credited.join(genres, "movie_id")
                    .groupBy("person_id", "genre")
                    .agg(_count().alias("nb_titles")))


def person_genre_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per person and genre, the titles the person is credited on."""
    return genre_profile(principals_of(spark, source_dir),
                         titles_of(spark, source_dir))


def approx_people_per_year(principals: DataFrame, titles: DataFrame,
                           lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct people per start year from mergeable HLL sketches
    (relative standard error about 0.8% at ``lg_config_k`` 14).  Sketches
    keep small cardinalities as exact coupon lists, so small years are
    counted exactly; each map task merges its rows into one sketch per year
    before the shuffle."""
    years = titles.where(F.col("startYear").isNotNull()).select(
        F.col("id").alias("movie_id"), "startYear")
    credited = principals.where(F.col("person_id").isNotNull()).select(
        "movie_id", "person_id")
    sketches = (credited.join(years, "movie_id").groupBy("startYear")
                        .agg(F.hll_sketch_agg("person_id", lg_config_k)
                              .alias("__sketch")))
    return sketches.select("startYear",
                           F.hll_sketch_estimate("__sketch").alias("nb_people"))


def approx_distinct_people_per_year(spark: SparkSession,
                                    source_dir: str) -> DataFrame:
    """Estimated distinct people credited on titles of each start year."""
    return approx_people_per_year(principals_of(spark, source_dir),
                                  titles_of(spark, source_dir))


# -- one wide row per title ----------------------------------------------------

def profile(curated: DataFrame, ratings: DataFrame, principals: DataFrame,
            akas: DataFrame, episodes: DataFrame, crew: DataFrame) -> DataFrame:
    """Every child table is reduced to one row per title before the left
    joins, which then all run on the same key and partitioning."""
    credits = principals.groupBy(F.col("movie_id").alias("id")).agg(
        _count().alias("nb_credits"),
        F.count_distinct("person_id").alias("nb_people"))
    alt = akas.groupBy(F.col("movie_id").alias("id")).agg(
        _count().alias("nb_akas"))
    eps = episodes.groupBy(F.col("parent_movie").alias("id")).agg(
        _count().alias("nb_episodes"))
    directors = crew.select(
        F.col("movie_id").alias("id"),
        F.when(F.col("directors").isNotNull(), F.size("directors"))
         .cast("int").alias("nb_directors"))
    base = curated.select("id", "primaryTitle", "meta_type", "startYear")
    out = (base.join(ratings.select("id", "averageRating", "numVotes"), "id",
                     "left")
               .join(credits, "id", "left")
               .join(alt, "id", "left")
               .join(eps, "id", "left")
               .join(directors, "id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "id", "primaryTitle", "meta_type", "startYear", "averageRating",
        "numVotes",
        F.coalesce("nb_credits", zero).alias("nb_credits"),
        F.coalesce("nb_people", zero).alias("nb_people"),
        F.coalesce("nb_akas", zero).alias("nb_akas"),
        F.coalesce("nb_episodes", zero).alias("nb_episodes"),
        "nb_directors")


def title_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row per current title."""
    return profile(curated_of(spark, source_dir), ratings_of(spark, source_dir),
                   principals_of(spark, source_dir), akas_of(spark, source_dir),
                   episodes_of(spark, source_dir), crew_of(spark, source_dir))

