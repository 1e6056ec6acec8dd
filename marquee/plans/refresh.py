"""The whole refresh: load all seven dumps, reorganise titles, build the
genre bridge and run the reports from the stored tables.

Every write replaces its table through a staged copy, so running the
refresh twice, or again after it stopped part-way, leaves the same tables
as one clean run.  Titles are loaded under a name of their own, so the curated
table stays in place until its new copy is ready.  The first
failing step raises and stops the run.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import specs
from marquee.operators.steps import written
from marquee.plans import curate, loads, reports
from marquee.plans.history import AS_OF_DEFAULT
from marquee.sources.raw import read_raw
from marquee.warehouse import Warehouse

#: Titles as loaded, until their curated copy is in place.
LOADED = f"{curate.TITLES}_loaded"
REPORTS = ("titles_per_type", "titles_per_family", "films_per_year",
           "films_per_year_and_genre")


def refresh(spark: SparkSession, source_dir: str,
            warehouse: Warehouse, files: bool = False,
            until: dt.datetime | None = None) -> DataFrame:
    """Run the refresh into ``warehouse`` and return the flagship report
    (movie-family titles per start year and genre, 2012-2022) read back.
    With ``files``, ``source_dir`` holds the seven dumps as plain or gzipped
    tab-separated files (``title.basics.tsv.gz`` and so on).  Deliveries after
    ``until`` are left for :func:`refresh_later`."""
    loads.provision_catalog(warehouse)
    loads.load_all(spark, source_dir, warehouse, names={curate.TITLES: LOADED},
                   files=files, as_of=None if until is None else F.lit(until))
    return curate_and_report(warehouse)


def refresh_later(spark: SparkSession, source_dir: str, warehouse: Warehouse,
                  since: dt.datetime) -> DataFrame:
    """Bring a refreshed ``warehouse`` up to date with the deliveries after
    ``since``, without reading earlier ones.  A repeated run changes nothing."""
    for spec in specs.ALL_SPECS:
        later = read_raw(spark, source_dir, spec).where(F.col(specs.SNAPSHOT) > F.lit(since))
        loads.update_table(later, spec, warehouse,
                           LOADED if spec.table == curate.TITLES else None)
    return curate_and_report(warehouse)


def curate_and_report(warehouse: Warehouse) -> DataFrame:
    """Curated titles, genre bridge and reports from the loaded tables."""
    warehouse.write(reports.count_per_type(warehouse.table(LOADED)),
                    "titles_per_type")
    titles = curate.reorganise(warehouse, loaded=LOADED)
    warehouse.spark.sql(f"DROP TABLE {warehouse.qualified(LOADED)}")
    bridge = curate.build_bridge(warehouse)
    outputs = {
        "titles_per_family": reports.count_per_family(titles),
        "films_per_year": reports.count_films_per_year(titles),
        "films_per_year_and_genre":
            reports.count_films_per_year_and_genre(titles, bridge),
    }
    # The reports read the stored tables independently; their jobs run
    # side by side, and the first failure is raised once all have ended.
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        futures = {name: pool.submit(warehouse.write, df, name)
                   for name, df in outputs.items()}
    for future in futures.values():
        if future.exception() is not None:
            raise future.exception()
    return futures["films_per_year_and_genre"].result()


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole refresh into a fresh warehouse database."""
    return refresh(spark, source_dir, Warehouse.fresh(spark, "full_refresh"))


def column_figures(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``, delivery time and texts of positions
    left out: its rows, the values that are not null, and the distinct ones among them."""
    columns = [c for c in table.columns if c not in (specs.SNAPSHOT, loads.POSITION_TEXT)]
    wide = table.agg(F.count(F.lit(1)).alias("nb_rows"), *[
        F.struct(F.lit(c).alias("column_name"), F.count(c).alias("nb_filled"),
                 F.count_distinct(c).alias("nb_distinct")).alias(c) for c in columns])
    return wide.select("nb_rows", F.explode(F.array(*columns)).alias("figures")).select(
        F.lit(name).alias("table_name"), "figures.column_name", "nb_rows",
        "figures.nb_filled", "figures.nb_distinct")


def catalogue_from_dump_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh a new warehouse from the seven dump files, plain or gzipped, and
    report what each column of its stored tables holds."""
    wh = Warehouse.fresh(spark, "catalogue")
    refresh(spark, source_dir, wh, files=True)
    tables = {spec.table: wh.table(spec.table) for spec in specs.ALL_SPECS}
    tables[curate.BRIDGE] = curate.bridge(wh)
    return reduce(DataFrame.unionByName, [
        column_figures(table, name) for name, table in tables.items()])


def incremental_refresh(spark: SparkSession, source_dir: str,
                        split: dt.datetime = AS_OF_DEFAULT) -> DataFrame:
    """Refresh with the deliveries up to ``split``, then with the later ones, and
    show how the films per year and genre moved."""
    wh = Warehouse.fresh(spark, "incremental_refresh")
    # kept apart from the report's table, which the second run replaces
    before = written(refresh(spark, source_dir, wh, until=split), "films-before")
    after = refresh_later(spark, source_dir, wh, split)
    none = F.lit(0).cast("long")
    both = before.select("startYear", "genre", F.col("nb_record").alias("b"),
                         none.alias("a")).unionByName(
        after.select("startYear", "genre", none.alias("b"), F.col("nb_record").alias("a")))
    return both.groupBy("startYear", "genre").agg(
        F.sum("b").alias("nb_before"), F.sum("a").alias("nb_after"))
