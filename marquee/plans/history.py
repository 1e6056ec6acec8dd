"""Delivery history: the titles table as of a past instant, every version of
a title with its validity interval, per-day merges of deliveries, and rating
and vote changes between deliveries.

Windows here are partitioned by a single key; one key carries at most one
row per delivery day, so no window partition grows with the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee import specs
from marquee.functions.decode import decode_field
from marquee.operators.current import distinct_versions
from marquee.operators.merge import KeyedTable, dynamic_partition_overwrite
from marquee.operators.steps import written
from marquee.plans import loads
from marquee.sources.raw import read_raw
from marquee.warehouse import Warehouse

AS_OF_DEFAULT = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def _count() -> Column:
    return F.count(F.lit(1))


def as_of(raw_titles: DataFrame, instant: dt.datetime) -> DataFrame:
    """Titles as they stood at ``instant``: per title, its latest row
    delivered at or before it, decoded."""
    return loads.current(raw_titles, specs.TITLES, as_of=F.lit(instant))


def titles_as_of(spark: SparkSession, source_dir: str,
                 instant: dt.datetime = AS_OF_DEFAULT) -> DataFrame:
    """The titles table as it stood on 2026-07-01 00:00 UTC (or
    ``instant``), rebuilt from the delivery history."""
    return as_of(read_raw(spark, source_dir, specs.TITLES), instant)


def version_intervals(raw_titles: DataFrame) -> DataFrame:
    """Every delivered version of each title with [valid_from, valid_to)."""
    versions = distinct_versions(raw_titles, ["tconst"])
    w = Window.partitionBy("tconst").orderBy(specs.SNAPSHOT)
    nxt = F.lead(specs.SNAPSHOT).over(w)
    return versions.select(
        F.col("tconst").alias("id"),
        F.col(specs.SNAPSHOT).alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
        decode_field(specs.TITLES.field("type")),
        decode_field(specs.TITLES.field("primaryTitle")),
        decode_field(specs.TITLES.field("runtimeMinutes")))


HISTORY_COLUMNS = ["id", "valid_from", "valid_to", "is_current", "type",
                   "primaryTitle", "runtimeMinutes"]
# Stored layout: open versions in is_current=true; closed versions under
# the day of the delivery that closed them, a partition no later delivery
# writes again.
HISTORY_PARTITIONS = ["is_current", "closed_day"]


def _stored_layout(history: DataFrame) -> DataFrame:
    closed_day = F.date_format(F.col("valid_to"), "yyyy-MM-dd")
    return history.select("id", "valid_from", "valid_to", "type",
                          "primaryTitle", "runtimeMinutes", "is_current",
                          closed_day.alias("closed_day"))


class OutOfOrderDelivery(ValueError):
    """A delivery holds a version older than a title's open version that
    the history does not contain yet; closed versions would have to change,
    so the history must be rebuilt instead."""


def extend_history(warehouse: Warehouse, table: str,
                   delivery: DataFrame) -> DataFrame:
    """Add the versions of new deliveries (raw title rows) to a stored
    history table without rewriting closed versions.

    Read back are the open versions and those closed since the delivery's
    first day.  The open versions of the titles a delivery touches are closed
    by its versions.  Closed versions are appended, so several deliveries can
    close versions on one day, and then the open partition is replaced.
    Versions already in the history are skipped: replaying a delivery, or one
    that stopped between the two writes, changes nothing.
    """
    fresh = version_intervals(delivery).select(
        "id", "valid_from", "type", "primaryTitle", "runtimeMinutes")
    if not warehouse.exists(table):
        whole = _stored_layout(version_intervals(delivery))
        warehouse.write(whole, table, partition_by=HISTORY_PARTITIONS,
                        spread=HISTORY_PARTITIONS)
        return warehouse.table(table).select(*HISTORY_COLUMNS)
    stored = warehouse.table(table)
    since = fresh.agg(F.min("valid_from")).first()[0]
    if since is None:
        return stored.select(*HISTORY_COLUMNS)
    recent = stored.where(F.col("is_current") | (
        F.col("closed_day") >= F.date_format(F.lit(since), "yyyy-MM-dd")))
    known = recent.select("id", "valid_from")
    new = fresh.join(known, ["id", "valid_from"], "left_anti")
    open_rows = stored.where(F.col("is_current")).select(
        "id", "valid_from", "type", "primaryTitle", "runtimeMinutes")
    late = new.alias("n").join(open_rows.alias("o"), "id").where(
        F.col("n.valid_from") < F.col("o.valid_from"))
    if late.take(1):
        raise OutOfOrderDelivery(
            f"{table}: a delivery is older than the open versions")
    chained = open_rows.unionByName(new)
    w = Window.partitionBy("id").orderBy("valid_from")
    nxt = F.lead("valid_from").over(w)
    rows = chained.select("id", "valid_from", nxt.alias("valid_to"),
                          nxt.isNull().alias("is_current"), "type",
                          "primaryTitle", "runtimeMinutes")
    # kept apart from the table, which both writes change
    out = written(_stored_layout(rows).select(*stored.columns), "history")
    closed = recent.where(~F.col("is_current")).select("id", "valid_from")
    warehouse.recover(table)
    out.where(~F.col("is_current")).join(
        closed, ["id", "valid_from"], "left_anti").select(
        *stored.columns).write.insertInto(warehouse.qualified(table))
    with dynamic_partition_overwrite(warehouse.spark):
        out.where(F.col("is_current")).write.insertInto(
            warehouse.qualified(table), overwrite=True)
    return warehouse.table(table).select(*HISTORY_COLUMNS)


def title_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the version history of all titles (open versions apart from
    closed ones, closed ones by the day that closed them) and read it back.
    The deliveries before July 2026 are stored first and the later ones added
    to them."""
    wh = Warehouse.fresh(spark, "title_version_history")
    raw = read_raw(spark, source_dir, specs.TITLES)
    early = F.col(specs.SNAPSHOT) < F.lit(AS_OF_DEFAULT)
    extend_history(wh, "title_history", raw.where(early))
    return extend_history(wh, "title_history", raw.where(~early))


# -- per-day merge --------------------------------------------------------------

def merge_deliveries(spark: SparkSession, raw_titles: DataFrame,
                     warehouse: Warehouse, table: str = "movies",
                     days: list | None = None) -> DataFrame:
    """Merge each delivery day into the typed titles table, one day at a
    time in the given order (delivery order by default).

    A row replaces the stored record of its key only if it was delivered
    later; replaying a day changes nothing.  One pass over the deliveries
    first puts each day in files of its own.  Each day is appended to the
    table's change log and folded into the base every few days (see
    :class:`~marquee.operators.merge.KeyedTable`).
    """
    target = KeyedTable(warehouse, table, key="id")
    by_day = written(raw_titles.withColumn("__day", F.unix_micros(specs.SNAPSHOT))
                               .hint("rebalance", "__day"), "deliveries", ["__day"])
    if days is None:
        days = [r[0] for r in by_day.select(specs.SNAPSHOT).distinct()
                                    .orderBy(specs.SNAPSHOT).collect()]
    for day in days:
        delivery = by_day.where(F.col("__day").eqNullSafe(
            F.unix_micros(F.lit(day).cast("timestamp")))).drop("__day")
        target.upsert(loads.decode(delivery, specs.TITLES))
    return target.read()


def upsert_daily_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the title deliveries day by day into the typed titles table."""
    wh = Warehouse.fresh(spark, "upsert_daily_deliveries")
    raw = read_raw(spark, source_dir, specs.TITLES)
    return merge_deliveries(spark, raw, wh)


# -- ratings over time ------------------------------------------------------------

def rating_versions(raw_ratings: DataFrame) -> DataFrame:
    versions = distinct_versions(raw_ratings, ["tconst"])
    return versions.select(
        "tconst", specs.SNAPSHOT,
        decode_field(specs.RATINGS.field("averageRating")),
        decode_field(specs.RATINGS.field("numVotes")))


def first_and_last(raw_ratings: DataFrame) -> DataFrame:
    v = rating_versions(raw_ratings)
    packed = F.struct("averageRating", "numVotes")
    out = v.groupBy("tconst").agg(
        _count().alias("nb_versions"),
        F.min_by(packed, specs.SNAPSHOT).alias("__first"),
        F.max_by(packed, specs.SNAPSHOT).alias("__last"))
    return out.select(
        F.col("tconst").alias("id"), "nb_versions",
        F.col("__first.averageRating").alias("first_rating"),
        F.col("__first.numVotes").alias("first_votes"),
        F.col("__last.averageRating").alias("last_rating"),
        F.col("__last.numVotes").alias("last_votes"),
        (F.col("__last.numVotes").cast("bigint")
         - F.col("__first.numVotes")).alias("vote_change"))


def rating_history_deltas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each title's earliest and latest delivered rating and votes."""
    return first_and_last(read_raw(spark, source_dir, specs.RATINGS))


def votes_added_per_day(raw_ratings: DataFrame) -> DataFrame:
    v = rating_versions(raw_ratings)
    w = Window.partitionBy("tconst").orderBy(specs.SNAPSHOT)
    prev_ts = F.lag(specs.SNAPSHOT).over(w)
    prev_votes = F.lag("numVotes").over(w)
    steps = v.select(specs.SNAPSHOT, "numVotes", prev_ts.alias("__prev_ts"),
                     prev_votes.alias("__prev_votes"))
    added = (F.when(F.col("numVotes").isNull(), 0)
              .when(F.col("__prev_ts").isNull(), F.col("numVotes"))
              .when(F.col("__prev_votes").isNull(), 0)
              .otherwise(F.col("numVotes") - F.col("__prev_votes"))
              .cast("bigint"))
    return steps.groupBy(specs.SNAPSHOT).agg(
        F.count_if(F.col("__prev_ts").isNull()).alias("nb_new"),
        F.count_if(F.col("__prev_ts").isNotNull()).alias("nb_updated"),
        F.coalesce(F.sum(added), F.lit(0).cast("bigint")).alias("votes_added"))


def daily_votes_added(spark: SparkSession, source_dir: str) -> DataFrame:
    """Votes added and titles new or updated, per delivery day."""
    return votes_added_per_day(read_raw(spark, source_dir, specs.RATINGS))
