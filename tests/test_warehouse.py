"""Staged writes, swaps of partitioned tables, reruns and plan shape."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee import specs
from marquee.plans import curate, loads, refresh, reports
from marquee.warehouse import SwapError, Warehouse


@pytest.fixture()
def titles_wh(spark, small_dir):
    wh = Warehouse.fresh(spark, "test_wh")
    loads.load_table(spark, small_dir, specs.TITLES, wh)
    return wh


def test_reorganise_keeps_rows_and_layout(spark, titles_wh):
    before = titles_wh.count("movies")
    out = curate.reorganise(titles_wh)
    assert out.count() == before
    assert titles_wh.partition_columns("movies") == ["meta_type"]
    detail = {r["col_name"]: r["data_type"] for r in spark.sql(
        f"DESCRIBE TABLE EXTENDED {titles_wh.qualified('movies')}").collect()}
    assert detail.get("Num Buckets") == "10"
    parts = {r[0] for r in titles_wh.list_partitions("movies").collect()}
    assert parts <= {"meta_type=movie", "meta_type=short", "meta_type=series",
                     "meta_type=game"}
    # rerun replaces, never appends
    curate.reorganise(titles_wh)
    assert titles_wh.count("movies") == before


def test_failed_check_keeps_old_table(spark, titles_wh):
    before = titles_wh.count("movies")

    def reject(staged):
        raise SwapError("rejected for the test")

    with pytest.raises(SwapError):
        titles_wh.write(titles_wh.table("movies").limit(3), "movies",
                        check=reject)
    assert titles_wh.count("movies") == before


def test_bridge_rerun_does_not_double(spark, titles_wh):
    curate.reorganise(titles_wh)
    first = curate.build_bridge(titles_wh).count()
    assert curate.build_bridge(titles_wh).count() == first
    sizes = titles_wh.table("movies").select(
        F.sum(F.size(F.coalesce("genres", F.array())))).first()[0]
    assert first == sizes


def test_refresh_twice_equals_once(spark, small_dir):
    wh = Warehouse.fresh(spark, "test_refresh")
    once = sorted(refresh.refresh(spark, small_dir, wh).collect())
    twice = sorted(refresh.refresh(spark, small_dir, wh).collect())
    assert once == twice
    assert sorted(wh.table("titles_per_family").collect()) == sorted(
        reports.titles_per_family(spark, small_dir).collect())


def test_flagship_plan_prunes_and_pushes(spark, titles_wh):
    titles = curate.reorganise(titles_wh)
    bridge = curate.build_bridge(titles_wh)
    df = reports.count_films_per_year_and_genre(titles, bridge)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(meta_type" in plan
    assert "startYear" in plan and "PushedFilters" in plan
    assert "ReadSchema: struct<id:string,startYear:int>" in plan
    assert "Python" not in plan


def test_current_record_plan_aggregates_before_shuffle(spark, small_dir):
    df = loads.current_table(spark, small_dir, specs.PRINCIPALS)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_provision_is_idempotent_and_keeps_keys(spark):
    wh = Warehouse.fresh(spark, "test_provision")
    loads.provision_catalog(wh)
    loads.provision_catalog(wh)
    for spec in specs.ALL_SPECS:
        assert wh.table(spec.table).count() == 0
        assert wh.table(spec.table).columns == [f.name for f in spec.fields] + [
            "snapshot_ts"]
    assert wh.properties("movies")["marquee.primary_key"] == "id"
    assert wh.properties("ratings")["marquee.foreign_key.0"] == "id -> movies.id"



def _files_per_partition(df):
    """Data files of a table read through the catalog, per partition folder."""
    from collections import Counter
    return Counter(path.rsplit("/", 1)[0] for path in df.inputFiles())



def test_year_partitions_hold_one_file_each(spark, small_dir):
    out = curate.titles_by_year(spark, small_dir)
    files = _files_per_partition(out)
    years = out.select("startYear").distinct().count()
    assert len(files) == years
    assert max(files.values()) == 1


def test_largest_locale_is_written_as_several_files(spark, small_dir):
    out = curate.akas_by_locale(spark, small_dir)
    region, language, rows = out.groupBy("region", "language").count().orderBy(
        F.desc("count")).first()
    folder = "/".join(f"{name}={value or '__HIVE_DEFAULT_PARTITION__'}" for name, value in
                      (("region", region), ("language", language)))
    files = _files_per_partition(out)
    assert rows > out.count() / 3
    assert next(n for path, n in files.items() if path.endswith(folder)) > 3
    assert sum(files.values()) < len(files) + 2 * curate.LOCALE_TASKS


def test_hot_partition_is_split_over_files(spark):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "16k")
    try:
        # made-up rows spread over 16 tasks; one partition value holds 70%
        rows = (spark.range(0, 200_000, 1, 16)
                     .withColumn("region", F.when(F.col("id") % 10 < 7,
                                                  F.lit("XWW"))
                                  .otherwise((F.col("id") % 50).cast("string")))
                     .withColumn("title", F.repeat(F.lit("x"), 20)))
        wh = Warehouse.fresh(spark, "test_spread")
        out = wh.write(rows, "by_region", partition_by=["region"],
                       spread=["region"])
    finally:
        spark.conf.set(key, before)
    files = _files_per_partition(out)
    hot = [n for path, n in files.items() if path.endswith("region=XWW")]
    assert hot and hot[0] > 1
    assert out.count() == 200_000
