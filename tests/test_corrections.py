"""A withdrawn delivery leaves no trace, and erased people stay away."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marquee import specs
from marquee.plans import corrections, curate, duckdb_sql as S, erasure, loads, refresh
from marquee.sources.raw import read_raw
from marquee.warehouse import Warehouse
from tests.compare import assert_same, spark_rows


def _same_tables(left: Warehouse, right: Warehouse) -> None:
    for table in [s.table for s in specs.ALL_SPECS] + [curate.BRIDGE, *refresh.REPORTS]:
        want, got = left.table(table), right.table(table)
        assert got.count() == want.count(), table
        assert want.exceptAll(got.select(want.columns)).isEmpty(), table


def test_withdrawal_equals_a_refresh_without_the_delivery(spark, odd_dir, tmp_path):
    day = corrections.FAULTY_DAY
    for spec in specs.ALL_SPECS:
        read_raw(spark, odd_dir, spec).where(~corrections.delivered_on(day)).write.parquet(
            str(tmp_path / f"{spec.raw_name}.parquet"))
    clean, mended = (Warehouse.fresh(spark, f"withdraw_{x}") for x in ("clean", "mended"))
    refresh.refresh(spark, str(tmp_path), clean)
    refresh.refresh(spark, odd_dir, mended)
    assert_same(corrections.withdraw(mended, odd_dir, day), odd_dir, S.WITHDRAWN_DELIVERY_SQL)
    _same_tables(clean, mended)
    again = corrections.withdraw(mended, odd_dir, day)
    assert again.agg(F.sum(F.col("nb_restored") + F.col("nb_removed"))).first()[0] == 0
    _same_tables(clean, mended)
    # a day without deliveries still has a row for each table
    none = corrections.withdraw(mended, odd_dir, dt.date(2020, 1, 1)).collect()
    assert [r[1:] for r in none] == [(0, 0, 0, 0)] * 7


def test_only_versions_of_withdrawn_records_are_moved(spark):
    # made-up ratings; only t1 came on the faulty day
    day = corrections.FAULTY_DAY
    faulty, earlier = dt.datetime(day.year, day.month, day.day, 6), dt.datetime(2026, 1, 1)
    raw = spark.createDataFrame(
        [("t1", "5.0", "10", earlier), ("t1", "6.0", "12", faulty), ("t2", "7.0", "1", earlier)],
        "tconst string, averageRating string, numVotes string, snapshot_ts timestamp")
    stored = loads.current(raw, specs.RATINGS)
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        back = corrections.restored_records(raw, stored, specs.RATINGS, day)
        assert "BroadcastHashJoin" in back._jdf.queryExecution().executedPlan().toString()
        assert [tuple(r)[:3] for r in back.collect()] == [("t1", 5.0, 10)]
    finally:
        spark.conf.set(key, before)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_where_erased_people_were_found(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_same(corrections.erase_people(spark, source), source, S.ERASED_PEOPLE_SQL)


def test_erased_people_are_in_no_file_and_stay_away(spark, tmp_path, monkeypatch):
    # made-up people; "b" also stands inside longer ids
    moment = dt.datetime(2026, 6, 1)
    people = [("a", "A"), ("b", "B"), ("bb", "C"), ("c", "D")]
    crew = [("t1", "b,a,b,\\N,,bb", "b"), ("t2", "\\N", ""), ("t3", "a", None), ("t4", "c,c", "b")]
    credits = [("t1", "1", "b"), ("t1", "2", "bb"), ("t2", "x", "c"), ("t2", "y", "\\N")]
    for spec, rows in ((specs.PERSONS, people), (specs.CREW, crew), (specs.PRINCIPALS, credits)):
        width = len(spec.raw_columns)
        spark.createDataFrame(
            [(*r, *["x"] * (width - len(r)), moment) for r in rows],
            ", ".join(f"{c} string" for c in spec.raw_columns) + ", snapshot_ts timestamp"
        ).write.parquet(str(tmp_path / f"{spec.raw_name}.parquet"))
    wh = Warehouse.fresh(spark, "erasure")
    tables = (specs.PERSONS, specs.PRINCIPALS, specs.CREW)

    without, plans = erasure.without_people, []

    def watched(*args):
        rows = without(*args)
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return rows

    monkeypatch.setattr(erasure, "without_people", watched)

    def load():
        for spec in tables:
            loads.load_table(spark, str(tmp_path), spec, wh)

    def state():
        return (sorted(r.id for r in wh.table("persons").collect()),
                sorted((r.movie_id, r.person_id or "") for r in wh.table("principals").collect()),
                {r.movie_id: (r.directors, r.writers) for r in wh.table("crew").collect()})

    load()
    # rows shorter than their table have "x" in the other columns
    found = spark_rows(erasure.erase(wh, ["b", "b", "nobody"]))
    assert sorted(found) == [("b", 1, 1, 1, 2), ("nobody", 0, 0, 0, 0)]
    # no task gathers the rows of one person
    assert len(plans) == 3 and all("BroadcastHashJoin" in p for p in plans)
    assert not any("SortMergeJoin" in p for p in plans[:2])
    want = (["a", "bb", "c"], [("t1", "bb"), ("t2", ""), ("t2", "c")],
            {"t1": (["a", None, "", "bb"], []), "t2": (None, []), "t3": (["a"], None),
             "t4": (["c", "c"], [])})
    assert state() == want
    spec_files = [path for spec in tables for path in wh.table(spec.table).inputFiles()]
    folders = {os.path.dirname(p.replace("file:", "")) for p in spec_files}
    assert len(folders) == 3
    load()
    assert state() == want
    erasure.erase(wh, ["c"])
    load()
    assert state()[0] == ["a", "bb"] and state()[2]["t4"] == ([], [])
