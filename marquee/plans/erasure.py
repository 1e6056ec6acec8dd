"""Erasure of people who ask for it.

Their ids are noted in a table of the catalogue.  The stored tables are rewritten
without them, which leaves no data file that names them, and every later load
leaves them out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee import specs
from marquee.operators.steps import written
from marquee.warehouse import Warehouse

ERASED = "erased_people"
#: Column with a person's id in each table that has rows about people.
PERSON_COLUMNS = {specs.PERSONS.table: "id", specs.PRINCIPALS.table: "person_id"}
CREW_LISTS = ("directors", "writers")


def _without_members(crew: DataFrame, ids: DataFrame) -> DataFrame:
    """``crew`` without these people in its lists.  Only the places of erased
    items are joined back, so other rows and items stay as they are."""
    members = None
    for name in CREW_LISTS:
        items = crew.select("movie_id", F.lit(name).alias("list"),
                            F.posexplode(name).alias("place", "person_id"))
        members = items if members is None else members.unionByName(items)
    places = members.join(ids, "person_id", "left_semi").groupBy("movie_id").agg(*[
        F.collect_set(F.when(F.col("list") == name, F.col("place"))).alias(f"{name}_gone")
        for name in CREW_LISTS])

    def kept(name: str):
        def stays(_, place):
            return ~F.array_contains(F.col(f"{name}_gone"), place)
        return F.when(F.col(f"{name}_gone").isNull(), F.col(name)).otherwise(
            F.filter(name, stays))

    return crew.join(places, "movie_id", "left").withColumns(
        {name: kept(name) for name in CREW_LISTS}).select(crew.columns)


def without_people(typed: DataFrame, spec: specs.TableSpec, ids: DataFrame) -> DataFrame:
    """Typed rows of ``spec`` without the people in ``ids`` (person_id)."""
    if spec.table in PERSON_COLUMNS:
        column = PERSON_COLUMNS[spec.table]
        return typed.join(ids, typed[column] == ids["person_id"], "left_anti")
    return _without_members(typed, ids) if spec.table == specs.CREW.table else typed


def without_erased(warehouse: Warehouse, typed: DataFrame,
                   spec: specs.TableSpec) -> DataFrame:
    """Typed rows of ``spec`` without anybody erased from ``warehouse``."""
    about_people = spec.table in PERSON_COLUMNS or spec.table == specs.CREW.table
    if about_people and warehouse.exists(ERASED):
        return without_people(typed, spec, warehouse.table(ERASED))
    return typed


def _appearances(warehouse: Warehouse, ids: DataFrame) -> DataFrame:
    """Where each of ``ids`` is found: persons rows, credits, and titles they
    directed or wrote.  Rows are counted per person before any join."""
    crew = warehouse.table(specs.CREW.table)
    sources = {
        "nb_records": warehouse.table(specs.PERSONS.table).select(
            F.col("id").alias("person_id")),
        "nb_credits": warehouse.table(specs.PRINCIPALS.table).select("person_id"),
        "nb_directed": crew.select(F.explode(F.array_distinct("directors")).alias("person_id")),
        "nb_written": crew.select(F.explode(F.array_distinct("writers")).alias("person_id"))}
    found = ids
    for name, rows in sources.items():
        counts = rows.join(ids, "person_id", "left_semi").groupBy("person_id").agg(
            F.count(F.lit(1)).alias(name))
        found = found.join(counts, "person_id", "left")
    return found.fillna(0)


def erase(warehouse: Warehouse, person_ids: Sequence[str]) -> DataFrame:
    """Erase people from the stored persons, credits and crew tables, keep them
    out of later loads, and return where each was found.

    The ids are noted first.  If the run stops, another one with the same ids
    completes it, and so does the next load.
    """
    spark = warehouse.spark
    # sent to every task: a person with very many credits would fill the task that joins them
    ids = F.broadcast(spark.createDataFrame([(i,) for i in set(person_ids)],
                                            "person_id string"))
    report = written(_appearances(warehouse, ids), "erased")
    known = warehouse.table(ERASED).select("person_id") if warehouse.exists(ERASED) else None
    warehouse.write(ids if known is None else written(known.union(ids).distinct(), "ids"),
                    ERASED)
    for spec in (specs.PERSONS, specs.PRINCIPALS, specs.CREW):
        properties = {k: v for k, v in warehouse.properties(spec.table).items()
                      if k.startswith("marquee.") and "key" in k}
        warehouse.write(without_people(warehouse.table(spec.table), spec, ids), spec.table,
                        properties=properties)
    return report
