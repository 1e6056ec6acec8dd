"""A table replacement stopped after any of its steps loses no rows."""

from __future__ import annotations

import pytest

from marquee.operators.merge import KeyedTable
from marquee.warehouse import Warehouse


class Stopped(Exception):
    pass


@pytest.mark.parametrize("steps", range(8))
def test_upserts_go_on_after_a_stopped_swap(spark, monkeypatch, steps):
    def rows(first: int, last: int, day: int):
        return spark.range(first, last).selectExpr(
            "id", f"timestamp_seconds({day} * 86400) as snapshot_ts")

    wh = Warehouse.fresh(spark, "recovery")
    table = KeyedTable(wh, "t", key="id", compact_every=100)
    table.upsert(rows(0, 50, 1))
    table.upsert(rows(40, 60, 2))
    run, left = type(spark).sql, [steps]

    def stopping(self, query, *args, **kwargs):
        if query.startswith(("ALTER TABLE", "DROP TABLE")):
            if left[0] == 0:
                raise Stopped
            left[0] -= 1
        return run(self, query, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", stopping)
    with pytest.raises(Stopped):
        table.compact()
    monkeypatch.setattr(type(spark), "sql", run)
    again = KeyedTable(wh, "t", key="id")
    again.upsert(rows(55, 70, 3))
    assert again.read().count() == 70


def test_readers_and_a_replacement_do_not_disturb_each_other(spark, monkeypatch):
    def rows(n: int):
        return spark.range(n).selectExpr("id", "id % 3 as part")

    wh = Warehouse.fresh(spark, "readers")
    wh.write(rows(30), "t", partition_by=["part"])
    run, seen = type(spark).sql, []

    def read_after(self, query, *args, **kwargs):
        out = run(self, query, *args, **kwargs)
        if query.startswith(("ALTER TABLE", "MSCK REPAIR", "DROP TABLE")):
            # another job reads between any two steps of the replacement
            monkeypatch.setattr(type(spark), "sql", run)
            reader = Warehouse(spark, wh.database, wh.location)
            assert reader.exists("t")
            seen.append((reader.table("t").count(), reader.list_partitions("t").count()))
            monkeypatch.setattr(type(spark), "sql", read_after)
        return out

    monkeypatch.setattr(type(spark), "sql", read_after)
    assert wh.write(rows(60), "t", partition_by=["part"]).count() == 60
    monkeypatch.setattr(type(spark), "sql", run)
    assert len(seen) > 8 and {parts for _, parts in seen} == {3}
    counts = [n for n, _ in seen]
    assert set(counts) == {30, 60} and counts[-1] == 60
    assert [r["tableName"] for r in spark.sql(
        f"SHOW TABLES IN `{wh.database}`").collect()] == ["t"]
