"""The version history grows delivery by delivery without rewriting closed
versions, and ends equal to a build over the whole history."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marquee import specs
from marquee.plans import duckdb_sql as S, history
from marquee.sources.raw import read_raw
from marquee.warehouse import Warehouse
from tests.compare import assert_same


def _files(wh, table):
    root = os.path.join(wh.location.replace("file:", ""), table)
    found = {}
    for folder, _, names in os.walk(root):
        for n in names:
            if n.endswith(".orc") or "part-" in n:
                path = os.path.join(folder, n)
                found[path] = os.stat(path).st_mtime_ns
    return found


def test_extend_by_delivery(spark, small_dir):
    raw = read_raw(spark, small_dir, specs.TITLES)
    days = sorted(r[0] for r in raw.select("snapshot_ts").distinct().collect())
    cut = days[len(days) // 2]
    wh = Warehouse.fresh(spark, "test_history")
    history.extend_history(wh, "h", raw.where(F.col("snapshot_ts") < cut))
    closed_before = {p: t for p, t in _files(wh, "h").items()
                     if "is_current=false" in p}
    history.extend_history(wh, "h", raw.where(F.col("snapshot_ts") == cut))
    # replaying the same delivery changes nothing
    history.extend_history(wh, "h", raw.where(F.col("snapshot_ts") == cut))
    out = history.extend_history(wh, "h", raw.where(F.col("snapshot_ts") > cut))
    assert_same(out, small_dir, S.TITLE_VERSION_HISTORY_SQL)
    after = _files(wh, "h")
    assert all(after.get(p) == t for p, t in closed_before.items())
    # a made-up version of every title, older than its open version
    older = raw.withColumn("snapshot_ts",
                           F.lit(days[0]) + F.expr("INTERVAL 1 SECOND"))
    with pytest.raises(history.OutOfOrderDelivery):
        history.extend_history(wh, "h", older)
