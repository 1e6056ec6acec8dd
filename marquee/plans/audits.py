"""Audits of the raw dumps and the loaded tables: repeated and colliding
keys, orphan references, load-impact profile per raw column, and per-delivery
counts to check daily loads.

Reference checks run on distinct values with their counts first, so a value
that a large share of rows carries (the hot person of the credits) reaches
the anti join once, not once per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import specs
from marquee.functions.decode import NULL_MARKER, decode_field
from marquee.plans import loads
from marquee.sources.raw import read_raw


def _count() -> Column:
    return F.count(F.lit(1))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# -- primary keys -------------------------------------------------------------

def key_audit(raw: DataFrame, key: str, table_name: str,
              width: int = specs.ID_WIDTH) -> DataFrame:
    """Keys held by several rows of one delivery, and key prefixes of
    ``width`` characters shared by several distinct keys."""
    repeats = (raw.groupBy(F.col(key).alias("key"), specs.SNAPSHOT)
                  .agg(_count().alias("nb_record"))
                  .where(F.col("nb_record") > 1)
                  .select(F.lit(table_name).alias("table_name"),
                          F.lit("repeat").alias("kind"), "key",
                          specs.SNAPSHOT, "nb_record"))
    keys = raw.select(F.col(key).alias("full")).distinct()
    collisions = (keys.groupBy(F.substring("full", 1, width).alias("key"))
                      .agg(_count().alias("nb_record"))
                      .where(F.col("nb_record") > 1)
                      .select(F.lit(table_name).alias("table_name"),
                              F.lit("collision").alias("kind"), "key",
                              F.lit(None).cast("timestamp").alias(specs.SNAPSHOT),
                              "nb_record"))
    return repeats.unionByName(collisions)


def primary_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated primary keys within a delivery, and keys that would collide
    if cut to the nine characters of the original id columns."""
    return (key_audit(read_raw(spark, source_dir, specs.TITLES), "tconst",
                      "movies")
            .unionByName(key_audit(read_raw(spark, source_dir, specs.PERSONS),
                                   "nconst", "persons")))


# -- foreign keys -------------------------------------------------------------

def orphan_count(child_values: DataFrame, parent_ids: DataFrame,
                 relation: str) -> DataFrame:
    """Child rows whose non-null value matches no parent id.  Values are
    counted first, so each distinct value is looked up once."""
    counted = (child_values.where(F.col("value").isNotNull())
                           .groupBy("value").agg(_count().alias("n")))
    parents = parent_ids.select(F.col("id").alias("value")).distinct()
    orphans = counted.join(parents, "value", "left_anti")
    return orphans.agg(
        F.lit(relation).alias("relation"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("nb_orphan"))


def foreign_key_report(titles: DataFrame, ratings: DataFrame,
                       persons: DataFrame, crew: DataFrame,
                       principals: DataFrame, episodes: DataFrame,
                       akas: DataFrame) -> DataFrame:
    movies = titles.select("id")
    people = persons.select("id")

    def values(df: DataFrame, col: str) -> DataFrame:
        return df.select(F.col(col).alias("value"))

    known = persons.select(F.explode("knownForTitles").alias("value"))
    checks = [
        (values(ratings, "id"), movies, "ratings.id -> movies.id"),
        (values(crew, "movie_id"), movies, "crew.movie_id -> movies.id"),
        (values(principals, "movie_id"), movies,
         "principals.movie_id -> movies.id"),
        (values(principals, "person_id"), people,
         "principals.person_id -> persons.id"),
        (values(episodes, "movie_id"), movies, "episodes.movie_id -> movies.id"),
        (values(episodes, "parent_movie"), movies,
         "episodes.parent_movie -> movies.id"),
        (values(akas, "movie_id"), movies, "akas.movie_id -> movies.id"),
        (known, movies, "persons.knownForTitles -> movies.id"),
    ]
    return _union([orphan_count(c, p, r) for c, p, r in checks])


def foreign_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan references for each documented relation between tables."""
    t = {s.table: loads.current_table(spark, source_dir, s)
         for s in specs.ALL_SPECS}
    return foreign_key_report(t["movies"], t["ratings"], t["persons"],
                              t["crew"], t["principals"], t["episodes"],
                              t["akas"])


# -- load-impact profile -----------------------------------------------------------

def column_profile(raw: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """One row per raw column: how its fields fare under decoding.

    A single aggregate pass computes every counter of every column; the
    wide result row is then unpivoted into one row per column.
    """
    aggs = []
    names = []
    for f in spec.fields:
        c = F.col(f"`{f.source}`")
        marker = c == F.lit(NULL_MARKER)
        plain = c.isNotNull() & ~marker & (c != F.lit(""))
        if f.kind in specs.NUMERIC_KINDS or f.kind == specs.FLAG:
            unparsable = F.count_if(plain & decode_field(f).isNull())
        else:
            unparsable = F.lit(0).cast("bigint")
        if f.width is None or f.kind in specs.NUMERIC_KINDS \
                or f.kind == specs.FLAG:
            over = F.lit(0).cast("bigint")
        elif f.kind in specs.LIST_KINDS:
            items = F.split(c, ",", -1)
            over = F.count_if(F.exists(items, lambda x: F.length(x) > f.width))
        else:
            over = F.count_if(F.length(c) > f.width)
        counters = {
            "nb_rows": _count(),
            "nb_marker": F.count_if(marker),
            "nb_missing": F.count_if(c.isNull()),
            "nb_empty": F.count_if(c == F.lit("")),
            "nb_unparsable": unparsable,
            "nb_over_width": over,
            "nb_non_ascii": F.count_if(c.rlike("[^\\x00-\\x7F]")),
        }
        for stat, expr in counters.items():
            alias = f"{f.source}__{stat}"
            aggs.append(expr.alias(alias))
        names.append(f.source)
    wide = raw.agg(*aggs)
    stats = ["nb_rows", "nb_marker", "nb_missing", "nb_empty", "nb_unparsable",
             "nb_over_width", "nb_non_ascii"]
    per_column = F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"),
                 *[F.col(f"`{n}__{s}`").cast("bigint").alias(s) for s in stats])
        for n in names])).alias("p")
    return wide.select(per_column).select(
        F.lit(spec.raw_name).alias("table_name"), "p.column_name",
        *[F.col(f"p.{s}") for s in stats])


def load_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null markers, missing, empty, unparsable, over-width and non-ASCII
    fields per raw column of every dump (all rows, repeats included)."""
    return _union([column_profile(read_raw(spark, source_dir, s), s)
                   for s in specs.ALL_SPECS])


# -- deliveries ---------------------------------------------------------------

def delivery_counts(raw: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """Rows, keys, exact repeats and new keys of each daily delivery."""
    keys = list(spec.raw_key)
    ts = specs.SNAPSHOT
    distinct_rows = raw.groupBy(*raw.columns).agg(_count().alias("__c"))
    per_key = distinct_rows.groupBy(*keys, ts).agg(
        F.sum("__c").alias("__rows"), _count().alias("__distinct"))
    per_day = per_key.groupBy(ts).agg(
        F.sum("__rows").alias("nb_rows"), _count().alias("nb_keys"),
        F.sum("__distinct").alias("__distinct"))
    first = (per_key.groupBy(*keys).agg(F.min(ts).alias(ts))
                    .groupBy(ts).agg(_count().alias("nb_new_keys")))
    return (per_day.join(first, ts, "left")
                   .select(F.lit(spec.raw_name).alias("table_name"), ts,
                           F.col("nb_rows").cast("bigint"), "nb_keys",
                           (F.col("nb_rows") - F.col("__distinct"))
                           .cast("bigint").alias("nb_repeats"),
                           F.coalesce("nb_new_keys", F.lit(0).cast("bigint"))
                           .alias("nb_new_keys")))


def daily_delivery_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table and delivery: rows, keys, exact repeats and new keys."""
    return _union([delivery_counts(read_raw(spark, source_dir, s), s)
                   for s in specs.ALL_SPECS])
