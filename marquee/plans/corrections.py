"""Corrections of the stored catalogue: taking a faulty delivery back out, and
erasing people on request."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import specs
from marquee.operators.steps import written
from marquee.plans import curate, erasure, loads, refresh
from marquee.sources.raw import read_raw
from marquee.warehouse import Warehouse

FAULTY_DAY = dt.date(2026, 6, 15)
#: Up to so many records of a delivery, hashes of their keys are sent to every task.
FEW_RECORDS = 4_000_000
ERASED_PEOPLE = ("nm39990001", "nm40000020", "nm40000033", "nm00000000")


def delivered_on(day: dt.date) -> Column:
    """Whether a row came with the deliveries of a UTC day."""
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    return ((F.col(specs.SNAPSHOT) >= F.lit(start))
            & (F.col(specs.SNAPSHOT) < F.lit(start + dt.timedelta(days=1))))


def _same(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    return reduce(Column.__and__, [left[c].eqNullSafe(right[f"__{c}"]) for c in columns])


def _keys(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.select(*[F.col(c).alias(f"__{c}") for c in columns])


def restored_records(raw: DataFrame, stored: DataFrame, spec: specs.TableSpec,
                     day: dt.date) -> DataFrame:
    """The latest other version of each stored record that came on ``day``, typed.
    Only versions of these records are shuffled, unless the day brought very many."""
    key = loads.record_key(spec)
    faulty = written(_keys(stored.where(delivered_on(day)), key), "faulty")
    versions = raw.where(~delivered_on(day)).withColumns(
        dict(zip(key, [F.col(c) for c in spec.raw_key])))
    if faulty.count() <= FEW_RECORDS:
        # equal hashes of other records go in the exact join below
        hashes = F.broadcast(faulty.select(F.xxhash64(*faulty.columns).alias("__hash")))
        versions = versions.join(hashes, F.xxhash64(*key) == hashes["__hash"], "left_semi")
    return loads.current(versions.join(faulty, _same(versions, faulty, key), "left_semi"),
                         spec, position_text=True)


def withdraw(warehouse: Warehouse, source_dir: str, day: dt.date) -> DataFrame:
    """Take the deliveries of ``day`` back out of a refreshed catalogue and report,
    for each raw table, what became of the records they brought.

    Records whose stored version came on that day return to their latest earlier
    version, or go if there is none.  Tables that hold no such record are not
    written, and a repeated withdrawal changes nothing.
    """
    spark, reports, titles_changed = warehouse.spark, [], False
    for spec in specs.ALL_SPECS:
        raw = read_raw(spark, source_dir, spec)
        key = loads.record_key(spec)
        stored = loads.with_record_key(warehouse.table(spec.table), spec)
        restored = written(loads.without_erased(
            warehouse, restored_records(raw, stored, spec, day), spec), "restored")
        delivered = raw.where(delivered_on(day)).select(
            *[F.col(c).alias(k) for c, k in zip(spec.raw_key, key)]).distinct()
        faulty = _keys(stored.where(delivered_on(day)), key).withColumn("faulty", F.lit(True))
        back = _keys(restored, key).withColumn("back", F.lit(True))
        fate = delivered.join(faulty, _same(delivered, faulty, key), "left")
        fate = fate.join(back, _same(delivered, back, key), "left")
        count = F.count_if
        reports.append(written(fate.agg(
            F.count(F.lit(1)).alias("nb_delivered"),
            count(F.col("back").isNotNull()).alias("nb_restored"),
            count(F.col("faulty").isNotNull() & F.col("back").isNull()).alias("nb_removed"),
            count(F.col("faulty").isNull()).alias("nb_superseded")).select(
            F.lit(spec.raw_name).alias("table_name"), "*"), "fates"))
        if stored.where(delivered_on(day)).isEmpty():
            continue
        columns = restored.columns
        rows = stored.where(~delivered_on(day)).select(columns).unionByName(restored)
        titles = spec.table == curate.TITLES
        titles_changed |= titles
        warehouse.write(rows, refresh.LOADED if titles else spec.table,
                        properties=loads.key_properties(spec))
    if titles_changed:
        refresh.curate_and_report(warehouse)
    return reduce(DataFrame.unionByName, reports)


def withdraw_delivery(spark: SparkSession, source_dir: str,
                      day: dt.date = FAULTY_DAY) -> DataFrame:
    """Refresh a new catalogue with all deliveries, then take those of ``day``
    back out of it."""
    wh = Warehouse.fresh(spark, "withdraw_delivery")
    refresh.refresh(spark, source_dir, wh)
    return withdraw(wh, source_dir, day)


def erase_people(spark: SparkSession, source_dir: str,
                 person_ids: Sequence[str] = ERASED_PEOPLE) -> DataFrame:
    """Load persons, credits and crew into a new catalogue, then erase these people
    from it and report where each was found."""
    wh = Warehouse.fresh(spark, "erase_people")
    for spec in (specs.PERSONS, specs.PRINCIPALS, specs.CREW):
        loads.load_table(spark, source_dir, spec, wh)
    return erasure.erase(wh, person_ids)
