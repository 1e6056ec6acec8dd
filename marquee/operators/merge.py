"""Keyed upserts into stored tables (merge-on-read with compaction).

A keyed table is a compacted base table plus a log of appended changes.  An
upsert appends its rows to the log, which costs one small write and reads
nothing.  Reading resolves, per key, the record with the latest delivery
time over base and log; compaction writes that resolution as the new base
(through the warehouse's staged swap) and starts an empty log.

Because the latest record always wins, replaying the same rows, or rows
arriving late with an older delivery time, changes nothing: upserts are
idempotent, which is what makes retried micro-batches and restarted jobs
safe.  Rewriting happens once per ``compact_every`` upserts rather than on
every daily delivery, whose keys are spread over the whole table.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.current import latest_per_key
from marquee.specs import SNAPSHOT
from marquee.warehouse import Warehouse


@contextmanager
def dynamic_partition_overwrite(spark: SparkSession):
    """Overwrite only the partitions a write produces, for its duration."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


class KeyedTable:
    """A warehouse table holding one current record per key."""

    def __init__(self, warehouse: Warehouse, table: str, key: str,
                 ts: str = SNAPSHOT, compact_every: int = 16,
                 fmt: str = "orc"):
        self.warehouse = warehouse
        self.table = table
        self.log = f"{table}__changes"
        self.key = key
        self.ts = ts
        self.compact_every = compact_every
        self.fmt = fmt
        self._pending = 0

    def upsert(self, updates: DataFrame) -> None:
        """Record ``updates`` (typed rows with key and delivery time)."""
        if not self.warehouse.exists(self.table):
            self.warehouse.write(latest_per_key(updates, [self.key], self.ts),
                                 self.table, fmt=self.fmt)
            return
        self.warehouse.append(updates.select(*self.columns()), self.log,
                              fmt=self.fmt)
        self._pending += 1
        if self._pending >= self.compact_every:
            self.compact()

    def columns(self) -> list[str]:
        return self.warehouse.table(self.table).columns

    def resolved(self) -> DataFrame:
        base = self.warehouse.table(self.table)
        if not self.warehouse.exists(self.log):
            return base
        changes = self.warehouse.table(self.log).select(*base.columns)
        return latest_per_key(base.unionByName(changes), [self.key], self.ts)

    def compact(self) -> DataFrame:
        """Fold the change log into the base table."""
        if self.warehouse.exists(self.log):
            self.warehouse.write(self.resolved(), self.table, fmt=self.fmt)
            self.warehouse.spark.sql(
                f"DROP TABLE {self.warehouse.qualified(self.log)}")
        self._pending = 0
        return self.warehouse.table(self.table)

    def read(self) -> DataFrame:
        """The current records, compacting any pending changes first."""
        return self.compact()
