"""A refresh in two runs leaves the tables of one refresh over all deliveries."""

from __future__ import annotations

import datetime as dt

from marquee import specs
from marquee.plans import curate, erasure, loads, refresh
from marquee.plans.duckdb_sql import FILMS_BEFORE_AND_AFTER_JULY_SQL
from marquee.plans.history import AS_OF_DEFAULT
from marquee.sources.raw import raw_schema
from marquee.warehouse import Warehouse
from tests.compare import assert_same


def test_later_deliveries_complete_every_table(spark, odd_dir):
    whole, parts = (Warehouse.fresh(spark, f"refresh_{x}") for x in ("whole", "parts"))
    refresh.refresh(spark, odd_dir, whole)
    refresh.refresh(spark, odd_dir, parts, until=AS_OF_DEFAULT)
    tables = [s.table for s in specs.ALL_SPECS] + [curate.BRIDGE, *refresh.REPORTS]
    for _ in range(2):
        refresh.refresh_later(spark, odd_dir, parts, AS_OF_DEFAULT)
        for table in tables:
            want, got = whole.table(table), parts.table(table)
            assert got.count() == want.count(), table
            assert want.exceptAll(got.select(want.columns)).isEmpty(), table


def test_films_before_and_after(spark, odd_dir):
    assert_same(refresh.incremental_refresh(spark, odd_dir), odd_dir,
                FILMS_BEFORE_AND_AFTER_JULY_SQL)


def test_positions_that_decode_alike_are_records_of_their_own(spark, tmp_path):
    # made-up credits; three of the four positions cannot be read as numbers
    for spec in specs.ALL_SPECS:
        early, late = AS_OF_DEFAULT, AS_OF_DEFAULT + dt.timedelta(days=1)
        rows = [] if spec is not specs.PRINCIPALS else [
            ("t1", position, "p1", None, None, None, ts) for position in ("1", "x", "y", "z", "01")
            for ts in ([early] if position in "1x" else [late])]
        spark.createDataFrame(rows, raw_schema(spec)).write.parquet(
            str(tmp_path / f"{spec.raw_name}.parquet"))
    wh = Warehouse.fresh(spark, "positions")
    refresh.refresh(spark, str(tmp_path), wh, until=AS_OF_DEFAULT)
    assert wh.table("principals").count() == 2
    for _ in range(2):
        refresh.refresh_later(spark, str(tmp_path), wh, AS_OF_DEFAULT)
        assert wh.table("principals").count() == 5


def test_an_update_moves_new_rows_once(spark, monkeypatch):
    # made-up credits: repeated, with a null key, and one about a person erased later
    first, second, third = (AS_OF_DEFAULT + dt.timedelta(days=n) for n in range(3))

    def credits(*rows):
        return spark.createDataFrame(
            [(title, "1", person, None, None, None, day) for title, person, day in rows],
            raw_schema(specs.PRINCIPALS))

    def stored():
        return sorted((r.movie_id or "", r.person_id) for r in wh.table("principals").collect())

    wh = Warehouse.fresh(spark, "updates")
    wh.write(loads.current(credits(("t1", "p1", first), ("t2", "p2", first), (None, "p3", first)),
                           specs.PRINCIPALS, position_text=True), "principals")
    plans, write = [], Warehouse.write

    def writing(self, df, *args, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(self, df, *args, **options)

    monkeypatch.setattr(Warehouse, "write", writing)
    later = credits(("t1", "p4", second), ("t1", "p5", third), ("t1", "p5", third),
                    (None, "p6", second))
    loads.update_table(later, specs.PRINCIPALS, wh)
    assert plans[0].count("Exchange ") == 1
    assert stored() == [("", "p6"), ("t1", "p5"), ("t2", "p2")]

    wh.write(spark.createDataFrame([("p7",)], "person_id string"), erasure.ERASED)
    day = third + dt.timedelta(days=1)
    loads.update_table(credits(("t2", "p8", day), ("t2", "p7", day + dt.timedelta(days=1)),
                               ("t3", "p7", day)), specs.PRINCIPALS, wh)
    assert stored() == [("", "p6"), ("t1", "p5"), ("t2", "p2")]
