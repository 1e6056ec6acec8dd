"""The change log over made-up rating deliveries: runs, repeats and restarts."""

from __future__ import annotations

import datetime as dt

from marquee import specs
from marquee.plans import changes
from marquee.warehouse import Warehouse


def _day(n: int) -> dt.datetime:
    return dt.datetime(2026, 1, n)


def test_deliveries_append_once(spark):
    rows = [("t1", "5.0", "10", _day(1)), ("t1", "5.0", "12", _day(2)),
            ("t1", "\\N", "12", _day(3)), ("t1", None, "12", _day(4)),
            ("t2", "7.0", "1", _day(2)), ("t2", "7.0 ", "1", _day(4))]
    raw = spark.createDataFrame(
        rows, "tconst string, averageRating string, numVotes string, snapshot_ts timestamp")
    wh = Warehouse.fresh(spark, "changes")
    want = {("t1", 2, "numVotes", "10", "12"), ("t1", 3, "averageRating", "5.0", None),
            ("t2", 4, "averageRating", "7.0", "7.0 ")}

    def logged():
        got = [(r.record_key, r.snapshot_ts.day, r.column_name, r.old_value, r.new_value)
               for r in changes.change_log(wh).collect()]
        assert len(got) == len(set(got))
        return set(got)

    for day in (1, 2, 2, 3, 4):
        delivery = raw.where(f"day(snapshot_ts) = {day}")
        changes.append_changes(wh, delivery.unionByName(delivery), specs.RATINGS)
        assert logged() == {w for w in want if w[1] <= day}
    changes.append_changes(wh, raw, specs.RATINGS)
    assert logged() == want
    # as after a stop between logging changes and storing the latest versions
    wh.write(raw.where("day(snapshot_ts) = 2"), "latest_title_ratings")
    changes.append_changes(wh, raw, specs.RATINGS)
    assert logged() == want


def test_versions_are_moved_once(spark):
    raw = spark.createDataFrame(
        [("t1", "5.0", "10", _day(1))] * 2 + [("t1", "5.0", "12", _day(2))],
        "tconst string, averageRating string, numVotes string, snapshot_ts timestamp")
    versions = changes._versions(None, raw, specs.RATINGS)
    assert versions._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert sorted((r.numVotes, r.latest) for r in versions.collect()) == [
        ("10", False), ("12", True)]


def test_versions_are_stored_once_and_read_once_for_the_log(spark, monkeypatch):
    raw = spark.createDataFrame(
        [("t1", "5.0", "10", _day(1)), ("t1", "5.0", "12", _day(2)),
         (None, "1.0", "1", _day(1)), (None, None, "2", _day(2)), (None, None, "2", _day(2))],
        "tconst string, averageRating string, numVotes string, snapshot_ts timestamp")
    wh = Warehouse.fresh(spark, "changes_read")
    stored, read = [], []
    stage, table = Warehouse.stage, Warehouse.table

    def staging(self, df, name, **options):
        stored.append(stage(self, df, name, **options))
        return stored[-1]

    def reading(self, name):
        read.append(name)
        return table(self, name)

    monkeypatch.setattr(Warehouse, "stage", staging)
    monkeypatch.setattr(Warehouse, "table", reading)
    changes.append_changes(wh, raw, specs.RATINGS)
    assert len(stored) == 1 and read.count(stored[0]) == 1
    assert sorted((r.record_key or "", r.column_name, r.old_value, r.new_value)
                  for r in changes.change_log(wh).collect()) == [
        ("", "averageRating", "1.0", None), ("", "numVotes", "1", "2"),
        ("t1", "numVotes", "10", "12")]
    assert sorted((r.tconst or "", r.numVotes)
                  for r in changes.latest_versions(wh, specs.RATINGS).collect()) == [
        ("", "2"), ("t1", "12")]
