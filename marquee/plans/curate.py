"""Curated layout of the catalogue: title families, the partitioned and
bucketed titles table, the genre bridge, and the tables derived from list
columns (genre dimension, recoded genre ids, person-title bridge) and from
alternative partition layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import specs
from marquee.functions.family import family_of
from marquee.operators.numbering import number_sorted
from marquee.operators.steps import written
from marquee.plans import loads
from marquee.warehouse import Bucketing, SwapError, Warehouse

TITLES = "movies"
BRIDGE = "movie_genres"
TITLE_BUCKETS = Bucketing(10, "startYear")
# The bridge keeps the exact genre text as a data column and partitions on a
# copy of it: a partition value cannot hold '' (it reads back as null).
GENRE_PARTITION = "genre_partition"
#: Tasks at least that write alternative titles, so that few of them suffice to
#: split a large locale.
LOCALE_TASKS = 16


def classify(titles: DataFrame, type_col: str = "type") -> DataFrame:
    """Titles with their family as ``meta_type``."""
    return titles.withColumn("meta_type", family_of(type_col))


def family_counts(titles: DataFrame) -> dict[str | None, int]:
    """Titles per family; one small row per family reaches the driver."""
    rows = titles.groupBy("meta_type").agg(F.count(F.lit(1)).alias("n"))
    return {r["meta_type"]: r["n"] for r in rows.collect()}


def reorganise(warehouse: Warehouse, table: str = TITLES,
               loaded: str | None = None) -> DataFrame:
    """Rewrite ``table`` (or the titles in ``loaded``) partitioned by family
    with ten hash buckets on start year, and swap the copy in as ``table``
    after checking per-family counts.

    If the staged copy's family counts differ from the source's, the job
    fails and the current table stays in place.
    """
    source = warehouse.table(loaded or table)
    expected = family_counts(classify(source))
    staged = warehouse.stage(classify(source), table,
                             partition_by=["meta_type"],
                             bucketing=TITLE_BUCKETS)
    got = family_counts(warehouse.table(staged))
    if got != expected:
        warehouse.spark.sql(f"DROP TABLE {warehouse.qualified(staged)}")
        raise SwapError(f"{table}: staged family counts {got} "
                        f"differ from the source's {expected}")
    warehouse.swap_in(staged, table, expected_rows=sum(expected.values()))
    return warehouse.table(table)


def genre_rows(titles: DataFrame, id_col: str = "id") -> DataFrame:
    """One (id, genre) row per item of each title's genre list, items as
    they are; null or empty lists give no row."""
    return titles.select(F.col(id_col).alias("id"),
                         F.explode("genres").alias("genre"))


def build_bridge(warehouse: Warehouse, titles_table: str = TITLES,
                 bridge_table: str = BRIDGE) -> DataFrame:
    """Replace the title-genre bridge, partitioned by genre, from the
    stored curated titles.  A rerun replaces it, so counts never double."""
    rows = genre_rows(warehouse.table(titles_table)).withColumn(
        GENRE_PARTITION, F.col("genre"))
    warehouse.write(rows, bridge_table, partition_by=[GENRE_PARTITION],
                    spread=[GENRE_PARTITION])
    return bridge(warehouse, bridge_table)


def bridge(warehouse: Warehouse, bridge_table: str = BRIDGE,
           genre: str | None = None) -> DataFrame:
    """The (id, genre) rows, or those of one ``genre``, for which only its
    partition is read."""
    rows = warehouse.table(bridge_table)
    if genre is not None:
        rows = rows.where(F.col("genre") == genre)
        if genre:  # a partition value cannot be empty text
            rows = rows.where(F.col(GENRE_PARTITION) == genre)
    return rows.select("id", "genre")


def prepare(spark: SparkSession, label: str, source_dir: str) -> Warehouse:
    """A fresh warehouse holding the typed titles table."""
    wh = Warehouse.fresh(spark, label)
    loads.load_table(spark, source_dir, specs.TITLES, wh)
    return wh


# -- jobs -------------------------------------------------------------------

def reorganise_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load titles, classify each into a family, rewrite the table
    partitioned by family and bucketed by start year, swap it in."""
    wh = prepare(spark, "reorganise_titles", source_dir)
    return reorganise(wh)


def build_genre_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Explode the genre lists of all curated titles into a bridge table
    partitioned by genre."""
    wh = prepare(spark, "build_genre_bridge", source_dir)
    reorganise(wh)
    return build_bridge(wh)


def list_partitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Partitions of the curated titles table as ``meta_type=...`` rows."""
    wh = prepare(spark, "list_partitions", source_dir)
    reorganise(wh)
    return wh.list_partitions(TITLES)


def replace_table_with_rebuild(spark: SparkSession,
                               source_dir: str) -> DataFrame:
    """Swap the rebuilt partitioned copy in place of the typed titles
    table and count its rows per family, read back through the catalog."""
    wh = prepare(spark, "replace_table_with_rebuild", source_dir)
    reorganise(wh)
    return (wh.table(TITLES).groupBy("meta_type")
              .agg(F.count(F.lit(1)).alias("nb_record")))


def distinct_genre_values(titles: DataFrame) -> DataFrame:
    return genre_rows(titles).select("genre").distinct()


def write_distinct_genres(warehouse: Warehouse, titles: DataFrame,
                          table: str = "genre") -> DataFrame:
    """Distinct genre values saved as a delimited text table.  Nulls are
    written as the dumps' own marker ``\\N``, so an empty genre and a null
    one stay apart when the table is read back."""
    return warehouse.write(distinct_genre_values(titles), table, fmt="csv",
                           options={"nullValue": "\\N",
                                    "ignoreLeadingWhiteSpace": "false",
                                    "ignoreTrailingWhiteSpace": "false"})


def genre_dimension_of(genres: DataFrame) -> DataFrame:
    """Number the non-null distinct genres 1..n in code-point order."""
    values = genres.where(F.col("genre").isNotNull()).select("genre").distinct()
    return number_sorted(values, "genre", "genre_id").select("genre_id",
                                                             "genre")


def recode(titles: DataFrame, dimension: DataFrame) -> DataFrame:
    """Each title's genre list as dimension ids, same order and length.

    Items are exploded with their position, matched to the dimension (a
    small table that adaptive execution broadcasts once it has measured
    it) and gathered again per title; a null list stays null and an empty
    list stays empty.
    """
    items = titles.select(
        "id", F.col("genres").isNull().alias("__null"),
        F.posexplode_outer("genres").alias("pos", "genre"))
    matched = items.join(dimension, "genre", "left")
    packed = F.when(F.col("pos").isNotNull(),
                    F.struct(F.col("pos"), F.col("genre_id")))
    grouped = matched.groupBy("id").agg(
        F.first("__null").alias("__null"),
        F.array_sort(F.collect_list(packed)).alias("__items"))
    return grouped.select(
        "id",
        F.when(~F.col("__null"),
               F.transform("__items", lambda s: s["genre_id"]))
         .cast("array<int>").alias("genre_ids"))


def distinct_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the distinct genre values of all current titles as a table."""
    wh = Warehouse.fresh(spark, "distinct_genres")
    titles = loads.current_table(spark, source_dir, specs.TITLES)
    return write_distinct_genres(wh, titles)


def genre_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the genre dimension: distinct genres numbered in order."""
    wh = Warehouse.fresh(spark, "genre_dimension")
    titles = loads.current_table(spark, source_dir, specs.TITLES)
    genres = write_distinct_genres(wh, titles)
    return wh.write(genre_dimension_of(genres), "genre_dimension")


def recode_genre_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace each title's genre names by genre dimension ids."""
    titles = loads.current_table(spark, source_dir, specs.TITLES)
    dimension = genre_dimension_of(distinct_genre_values(titles))
    return recode(titles, dimension)


def titles_by_genre(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every non-null genre membership of a title with its dimension id."""
    wh = prepare(spark, "titles_by_genre", source_dir)
    reorganise(wh)
    rows = build_bridge(wh)
    dimension = wh.write(genre_dimension_of(rows), "genre_dimension")
    out = (rows.where(F.col("genre").isNotNull())
               .join(dimension, "genre")
               .select("genre_id", "genre", F.col("id").alias("tconst")))
    return wh.write(out, "titles_by_genre")


def titles_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles partitioned by start year, one partition per year; rows are
    rebalanced on the year so a large year is split over a few files
    rather than one task, and small years are not scattered."""
    wh = Warehouse.fresh(spark, "titles_by_year")
    titles = loads.current_table(spark, source_dir, specs.TITLES)
    out = titles.select("id", "originalTitle", "startYear")
    return wh.write(out, "titles_by_year", partition_by=["startYear"],
                    spread=["startYear"])


def titles_by_raw_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current titles partitioned by their raw title type."""
    wh = Warehouse.fresh(spark, "titles_by_raw_type")
    titles = loads.current_table(spark, source_dir, specs.TITLES)
    cols = [c for c in titles.columns if c != "type"] + ["type"]
    out = wh.write(titles.select(*cols), "titles_by_raw_type",
                   partition_by=["type"], spread=["type"])
    return out.select(*titles.columns)


def known_for_rows(persons: DataFrame) -> DataFrame:
    """(person_id, movie_id) per non-null item of each known-for list."""
    return (persons.select(F.col("id").alias("person_id"),
                           F.explode("knownForTitles").alias("movie_id"))
                   .where(F.col("movie_id").isNotNull()))


def person_title_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the person-title bridge from each person's known-for list."""
    wh = Warehouse.fresh(spark, "person_title_bridge")
    persons = loads.current_table(spark, source_dir, specs.PERSONS)
    return wh.write(known_for_rows(persons), "person_titles")


def spread_locales(akas: DataFrame, tasks: int) -> DataFrame:
    """``akas`` dealt to ``tasks`` tasks so that each locale lies together,
    except that a locale with a large share of the rows (the world-wide region, a
    null language) gets as many pieces as it fills tasks."""
    total = akas.count()
    # fewer than `tasks` locales can hold more than their share
    large = (akas.groupBy(F.col("region").alias("r"), F.col("language").alias("l"))
                 .agg(F.ceil(F.count(F.lit(1)) * tasks / max(total, 1)).alias("pieces"))
                 .where("pieces > 1"))
    same = F.col("region").eqNullSafe(F.col("r")) & F.col("language").eqNullSafe(F.col("l"))
    piece = F.pmod(F.xxhash64("movie_id", "ordering"), F.coalesce("pieces", F.lit(1)))
    return (akas.join(F.broadcast(large), same, "left").withColumn("piece", piece)
                .repartition(tasks, "region", "language", "piece").select(akas.columns))


def akas_by_locale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Alternative titles partitioned by region, then language, with the largest
    locales in several files each."""
    wh = Warehouse.fresh(spark, "akas_by_locale")
    akas = written(loads.current_table(spark, source_dir, specs.AKAS), "akas")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), LOCALE_TASKS)
    cols = [c for c in akas.columns if c not in ("region", "language")]
    out = wh.write(spread_locales(akas, tasks).select(*cols, "region", "language"),
                   "akas_by_locale", partition_by=["region", "language"])
    return out.select(*akas.columns)


def regional_titles(akas: DataFrame, titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per region and title released there, with its local names.

    Regions that differ in case or surrounding spaces are one; a title without
    known details or rating stays.  Names are gathered per region and title, so the
    world-wide region is spread over all tasks.
    """
    ascii_letters = "abcdefghijklmnopqrstuvwxyz"
    region = F.translate(F.trim("region"), ascii_letters, ascii_letters.upper())
    local = akas.select(region.alias("region"), "movie_id", "title").where(
        F.col("region") != "").groupBy("movie_id", "region").agg(
        F.array_sort(F.collect_set("title")).alias("local_titles"))
    known = titles.select(F.col("id").alias("movie_id"), "primaryTitle", "startYear", "genres")
    scores = ratings.select(F.col("id").alias("movie_id"), "averageRating", "numVotes")
    return local.join(known, "movie_id", "left").join(scores, "movie_id", "left")


def regional_catalogues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write each region's catalogue of the titles released there under a partition
    of its own, so that one region is read without the others."""
    wh = Warehouse.fresh(spark, "regional_catalogues")
    akas, titles, ratings = (loads.current_table(spark, source_dir, spec)
                             for spec in (specs.AKAS, specs.TITLES, specs.RATINGS))
    return write_regional_catalogues(wh, regional_titles(akas, titles, ratings))


def write_regional_catalogues(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Replace the regional catalogues and return them."""
    columns = [c for c in rows.columns if c != "region"]
    out = warehouse.write(rows.select(*columns, "region"), "regional_catalogues",
                          partition_by=["region"], spread=["region"])
    return out.select("region", *columns)
