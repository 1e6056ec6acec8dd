"""Raw records with missing or unreadable fields, set apart from clean ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import specs
from marquee.functions.decode import NULL_MARKER, decode_field
from marquee.plans.changes import record_columns
from marquee.sources.raw import read_raw
from marquee.warehouse import SwapError, Warehouse


def faults(spec: specs.TableSpec) -> Column:
    """The faulty fields of a raw record: ``missing`` ones, cut off the end of
    their line, and ``unparsable`` ones, whose text is no number or flag."""
    found = []
    for f in spec.fields:
        value = F.col(f"`{f.source}`")
        issue = F.when(value.isNull(), "missing")
        if f.kind in specs.NUMERIC_KINDS or f.kind == specs.FLAG:
            issue = issue.when(~value.isin(NULL_MARKER, "")
                               & decode_field(f).isNull(), "unparsable")
        found.append(F.struct(F.lit(f.source).alias("column_name"),
                              issue.alias("issue"), value.alias("value")))
    return F.filter(F.array(*found), lambda x: x["issue"].isNotNull())


def set_apart(warehouse: Warehouse, raw: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """Store every distinct raw record once, faulty ones in the partition
    ``quarantined=true``, and return the faulty fields."""
    records = raw.distinct()

    def complete(staged: DataFrame) -> None:
        want, got = records.count(), staged.drop("quarantined").distinct().count()
        if want != got or staged.count() != got:
            raise SwapError(f"{spec.raw_name}: {got} of {want} records stored")

    stored = warehouse.write(
        records.withColumn("quarantined", F.size(faults(spec)) > 0), spec.raw_name,
        partition_by=["quarantined"], check=complete)
    return stored.where("quarantined").select(
        *record_columns(spec), F.explode(faults(spec)).alias("fault")).select(
        "table_name", "record_key", "ordering", specs.SNAPSHOT, "fault.*")


def quarantine_bad_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the records of all seven dumps into clean and quarantined ones and
    list what is wrong with the latter."""
    wh = Warehouse.fresh(spark, "quarantine")
    return reduce(DataFrame.unionByName, [
        set_apart(wh, read_raw(spark, source_dir, spec), spec)
        for spec in specs.ALL_SPECS])
