"""A log of every field that changed between two deliveries of a record.

The log is one table, partitioned by the raw table a change belongs to.  Beside
it lies the latest version of each record, so a run compares new deliveries
with that and reads no older ones.  A run stores these versions, the earlier ones
it met and what each changed in one write; the log is filled from there.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from marquee import specs
from marquee.functions.decode import unmark
from marquee.operators.steps import shuffle_files_deleted
from marquee.plans.history import AS_OF_DEFAULT
from marquee.sources.raw import read_raw
from marquee.warehouse import Warehouse

LOG = "change_log"
ENTRY = ["record_key", "ordering", specs.SNAPSHOT, "column_name"]


def record_columns(spec: specs.TableSpec) -> list:
    """A record's key as ``record_key`` and, where it has one, ``ordering``."""
    key, *position = spec.raw_key
    ordering = F.col(position[0]) if position else F.lit(None).cast("string")
    return [F.lit(spec.raw_name).alias("table_name"), F.col(key).alias("record_key"),
            ordering.alias("ordering"), F.col(specs.SNAPSHOT)]


def _versions(known: DataFrame | None, delivery: DataFrame,
              spec: specs.TableSpec) -> DataFrame:
    """The latest known version of each record and the later ones delivered,
    each with the version ``before`` it and whether it is the ``latest``."""
    rows = delivery.withColumn("known", F.lit(False))
    if known is not None:
        rows = known.withColumn("known", F.lit(True)).unionByName(rows)
    # copies are told by their order, so rows are moved and sorted once for all steps
    order = Window.partitionBy(*spec.raw_key).orderBy(specs.SNAPSHOT)
    record = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    moment = F.col(specs.SNAPSHOT)
    later = rows.withColumns({
        "seen": F.max(F.when(F.col("known"), moment)).over(record),
        "copy": F.lag(moment).over(order).eqNullSafe(moment)}).where(
        F.col("known") | (~F.col("copy") & (F.col("seen").isNull() | (moment > F.col("seen")))))
    return later.drop("known", "seen", "copy").withColumns({
        "before": F.lag(F.struct(*spec.raw_columns)).over(order),
        "latest": F.lead(specs.SNAPSHOT).over(order).isNull()})


def changed_fields(spec: specs.TableSpec) -> Column:
    """The fields of a version that differ from the version before, with both
    values.  The null marker and a missing field are both null."""
    fields = [c for c in spec.raw_columns if c not in spec.raw_key]
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               unmark(F.col("before")[c]).alias("old_value"),
                               unmark(F.col(c)).alias("new_value")) for c in fields])
    changed = F.filter(pairs, lambda p: ~p["old_value"].eqNullSafe(p["new_value"]))
    return F.when(F.col("before").isNotNull() & (F.size(changed) > 0), changed)


def field_changes(versions: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """One row per changed field of stored versions."""
    return versions.select(
        *record_columns(spec), F.explode("changes").alias("change")).select(
        *ENTRY[:3], "change.*", "table_name")


def latest_versions(warehouse: Warehouse, spec: specs.TableSpec) -> DataFrame | None:
    """The latest known version of each record, if any run has stored them."""
    table = f"latest_{spec.raw_name}"
    if not warehouse.exists(table):
        return None
    stored = warehouse.table(table)
    if "latest" in stored.columns:  # without it, there are no earlier versions
        stored = stored.where("latest")
    return stored.select(*spec.raw_columns, specs.SNAPSHOT)


def append_changes(warehouse: Warehouse, delivery: DataFrame,
                   spec: specs.TableSpec) -> None:
    """Log what the raw rows of new deliveries change.

    Deliveries come in time order.  Versions no later than the latest known one
    are taken as logged, so a delivery appended again adds nothing; nor does
    one whose run stopped after its changes were logged.
    """
    latest = f"latest_{spec.raw_name}"
    moment = F.unix_micros(specs.SNAPSHOT)
    found = Observation(f"versions_{uuid.uuid4().hex}")
    versions = _versions(latest_versions(warehouse, spec), delivery, spec).withColumn(
        "changes", changed_fields(spec)).drop("before").observe(
        found, F.count(F.lit(1)).alias("rows"),
        F.min(F.when(F.col("changes").isNotNull(), moment)).alias("since"))
    with shuffle_files_deleted(warehouse.spark):
        staged = warehouse.stage(versions, latest)
    changes = field_changes(warehouse.table(staged), spec)
    if warehouse.exists(LOG):
        since = F.timestamp_micros(F.lit(found.get["since"]).cast("long"))
        logged = warehouse.table(LOG).where(
            (F.col("table_name") == spec.raw_name)
            & (F.col(specs.SNAPSHOT) >= since)).select(ENTRY)
        same = [changes[c].eqNullSafe(logged[c]) for c in ENTRY]
        changes = changes.join(logged, same, "left_anti")
    warehouse.append(changes, LOG, partition_by=["table_name"])
    # replaced last, so that a run that stops before is simply repeated
    warehouse.swap_in(staged, latest, expected_rows=found.get["rows"])


def change_log(warehouse: Warehouse) -> DataFrame:
    """All logged changes."""
    return warehouse.table(LOG).select(
        "table_name", *ENTRY, "old_value", "new_value")


def catalogue_change_log(spark: SparkSession, source_dir: str,
                         split: dt.datetime = AS_OF_DEFAULT) -> DataFrame:
    """Log the changes of all seven dumps: first the deliveries before
    ``split``, then the later ones."""
    wh = Warehouse.fresh(spark, "catalogue_change_log")
    early = F.col(specs.SNAPSHOT) < F.lit(split)
    for part in (early, ~early):
        for spec in specs.ALL_SPECS:
            append_changes(wh, read_raw(spark, source_dir, spec).where(part), spec)
    return change_log(wh)
