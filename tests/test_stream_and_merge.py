"""Keyed upserts (late rows, replays) and streaming ingest that is stopped
and restarted part-way."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from marquee import specs
from marquee.operators.merge import KeyedTable
from marquee.plans import duckdb_sql as S, loads
from marquee.sources.raw import read_raw
from marquee.streaming import ingest
from marquee.warehouse import Warehouse
from tests.compare import assert_same

D1 = dt.datetime(2026, 6, 1)
D2 = dt.datetime(2026, 6, 2)
D3 = dt.datetime(2026, 6, 3)


def test_late_rows_never_win_and_replays_change_nothing(spark):
    wh = Warehouse.fresh(spark, "test_merge")
    table = KeyedTable(wh, "t", key="id", compact_every=2)
    schema = "id string, v string, snapshot_ts timestamp"
    table.upsert(spark.createDataFrame([("a", "a2", D2), ("b", "b1", D1)], schema))
    table.upsert(spark.createDataFrame([("a", "a1", D1)], schema))   # late
    table.upsert(spark.createDataFrame([("b", "b3", D3), ("c", "c3", D3)], schema))
    table.upsert(spark.createDataFrame([("b", "b3", D3)], schema))   # replay
    got = sorted((r["id"], r["v"]) for r in table.read().collect())
    assert got == [("a", "a2"), ("b", "b3"), ("c", "c3")]


def _landing(spark, source_dir):
    """Split title_basics into delivery files under a fresh folder."""
    folder = tempfile.mkdtemp(prefix="marquee-landing-")
    raw = read_raw(spark, source_dir, specs.TITLES)
    days = sorted(r[0] for r in raw.select("snapshot_ts").distinct().collect())
    return folder, raw, days


def _deliver(raw, folder, days):
    for i, day in enumerate(days):
        (raw.where(F.col("snapshot_ts") == F.lit(day)).coalesce(1)
            .write.mode("overwrite").parquet(os.path.join(folder, f"d{i:03d}")))


def test_stream_restart_gives_the_load_result(spark, small_dir):
    folder, raw, days = _landing(spark, small_dir)
    wh = Warehouse.fresh(spark, "test_stream")
    ckpt = os.path.join(wh.location, "_ckpt")
    half = len(days) // 2
    # deliveries arrive out of order: the second half lands first
    _deliver(raw, folder, days[half:])
    ingest.ingest_current(spark, folder, specs.TITLES, wh, "movies", "id",
                          checkpoint=ckpt, max_files_per_trigger=3)
    # the job stops; more (older) deliveries land; it restarts from the
    # checkpoint and reads only the new files
    _deliver(raw, os.path.join(folder, "late"), days[:half])
    out = ingest.ingest_current(spark, folder, specs.TITLES, wh, "movies",
                                "id", checkpoint=ckpt,
                                max_files_per_trigger=5)
    assert_same(out, small_dir, S.CURRENT_TITLES_SQL)


def test_family_counts_follow_type_changes(spark, small_dir):
    folder, raw, days = _landing(spark, small_dir)
    wh = Warehouse.fresh(spark, "test_family_stream")
    ckpt = os.path.join(wh.location, "_ckpt")
    _deliver(raw, folder, days[: len(days) // 3])
    ingest.maintain_family_counts(spark, folder, wh, checkpoint=ckpt,
                                  max_files_per_trigger=4)
    _deliver(raw, os.path.join(folder, "rest"), days[len(days) // 3:])
    out = ingest.maintain_family_counts(spark, folder, wh, checkpoint=ckpt,
                                        max_files_per_trigger=7)
    assert_same(out, small_dir, S.FAMILY_COUNTS_SQL)
    typed = loads.current_table(spark, small_dir, specs.TITLES)
    assert sum(r[1] for r in out.collect()) == typed.count()
