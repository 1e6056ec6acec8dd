"""Catalog tables of one warehouse database: provisioning, staged writes that
swap in only after a check, partition listings and table replacement.

Every write goes to a uniquely named staging table first and replaces the
target by rename only once the staged copy is complete and checked.  Renaming a
partitioned table in the session catalog keeps the old partition locations, so
each rename of a partitioned table is followed by ``MSCK REPAIR TABLE``; the old
table is dropped last, after the new one has been read back whole.

A table property tells which copies are whole and which are on the move.  At any
moment of a replacement, and wherever it stops, one copy is whole.  Readers take
that one where it is and rename nothing, so they can neither miss the table nor
disturb the job that replaces it.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.session import checkpoint_root

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

BUCKET_COLUMN = "__bucket"

#: Table property of copies that take part in a replacement, and its values: a
#: copy that can stand in for the table, and one that is being renamed.
STATE, WHOLE, MOVING = "marquee.copy", "whole", "moving"
#: How often a reader looks for a table that is renamed at the same time.
LOOKUPS = 100


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"invalid identifier {name!r}")
    return name


def _suffix() -> str:
    """A unique ending; later ones sort after earlier ones."""
    return f"{time.time_ns():016x}{uuid.uuid4().hex[:6]}"


@dataclass(frozen=True)
class Bucketing:
    """``n`` hash buckets on ``column`` inside each partition."""

    n: int
    column: str


class SwapError(RuntimeError):
    """A staged copy did not match its source; the old table was kept."""


class Warehouse:
    """One catalog database stored at ``location``."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = _check_name(database)
        self.location = location.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str,
              root: str | None = None) -> "Warehouse":
        """A new, uniquely named database below the shared storage root
        (``spark.checkpoint.dir`` unless ``root`` is given)."""
        base = (root or checkpoint_root(spark)).rstrip("/")
        name = f"{_check_name(label)}_{_suffix()}"
        wh = cls(spark, name, f"{base}/warehouse/{name}.db")
        wh.provision()
        return wh

    # -- names -------------------------------------------------------------
    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{_check_name(table)}`"

    def exists(self, table: str) -> bool:
        """Whether the table can be read, if only from a copy that a running or
        stopped replacement has under another name."""
        return self._readable(table) is not None

    def _present(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def _copies(self, table: str) -> list[str]:
        """Staged and set-aside copies of ``table``, the latest first."""
        names = [r["tableName"] for r in self.spark.sql(
            f"SHOW TABLES IN `{self.database}` LIKE '{table}__*'").collect()]
        found = [n for n in names if re.fullmatch(rf"{table}__(stage|old)_[0-9a-f]+", n, re.I)]
        return sorted(found, key=lambda n: n.rsplit("_", 1)[1], reverse=True)

    def _readable(self, table: str) -> str | None:
        """The name under which ``table`` can be read now."""
        for attempt in range(LOOKUPS):
            try:
                if self._present(table) and self._state(table) != MOVING:
                    return table
                for name in self._copies(table):
                    if self._state(name) == WHOLE:
                        return name
                if not self._present(table):
                    return None
            except AnalysisException:  # renamed between two of these questions
                if attempt == LOOKUPS - 1:
                    raise
            time.sleep(0.05)
        return table

    def _state(self, table: str) -> str | None:
        return self.properties(table).get(STATE)

    def _mark(self, table: str, state: str | None) -> None:
        if state is None:
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} "
                           f"UNSET TBLPROPERTIES IF EXISTS ('{STATE}')")
        else:
            self.set_properties(table, {STATE: state})

    def _rename(self, table: str, to: str, state: str | None) -> None:
        """Rename a table that readers can do without, and leave it in ``state``."""
        self._mark(table, MOVING)
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} "
                       f"RENAME TO {self.qualified(to)}")
        self.repair(to)
        self._mark(to, state)

    def recover(self, table: str) -> bool:
        """Bring ``table`` back under its own name if a replacement stopped
        half-way, and tell whether it is there.  For writers that change a table
        in place; other copies stay, since they belong to the stopped run."""
        if self._present(table):
            if self._state(table) == MOVING:
                self.repair(table)
                self._mark(table, None)
            return True
        copy = self._readable(table)
        if copy is not None:
            self._rename(copy, table, None)
        return copy is not None

    def table(self, table: str) -> DataFrame:
        """The table read through the catalog.  Its cached file listing is
        refreshed first: writers in other sessions (a streaming query runs
        each micro-batch in a cloned session) do not invalidate this
        session's cache."""
        for attempt in range(LOOKUPS):
            name = self.qualified(self._readable(table) or table)
            try:
                self.spark.catalog.refreshTable(name)
                return self.spark.table(name)
            except AnalysisException:  # renamed since it was looked up
                if attempt == LOOKUPS - 1 or not self.exists(table):
                    raise

    # -- provisioning --------------------------------------------------------
    def provision(self) -> None:
        """Create the database if needed; idempotent."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` "
            f"LOCATION '{self.location}'")

    def partition_columns(self, table: str) -> list[str]:
        cols = self.spark.catalog.listColumns(f"{self.database}.{table}")
        return [c.name for c in cols if c.isPartition]

    def set_properties(self, table: str, properties: dict[str, str]) -> None:
        if not properties:
            return
        body = ", ".join(
            f"'{k}' = '{v}'" for k, v in sorted(properties.items()))
        self.spark.sql(
            f"ALTER TABLE {self.qualified(table)} SET TBLPROPERTIES ({body})")

    def properties(self, table: str) -> dict[str, str]:
        rows = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.qualified(table)}").collect()
        return {r["key"]: r["value"] for r in rows}

    # -- writing -------------------------------------------------------------
    def stage(self, df: DataFrame, table: str, *, fmt: str = "orc",
              partition_by: Sequence[str] = (),
              bucketing: Bucketing | None = None,
              spread: Sequence[str | Column] | None = None,
              options: dict[str, str] | None = None,
              observation: Observation | None = None) -> str:
        """Write ``df`` to a new staging table and return its name.

        ``spread`` names the columns the rows are rebalanced on before the
        write: adaptive execution then splits a partition value that holds a
        large share of the rows over several tasks and files, and merges
        small ones, instead of one task writing a hot partition alone.
        """
        staged = f"{_check_name(table)}__stage_{_suffix()}"
        out = df
        if bucketing is not None:
            bucket_id = F.pmod(F.hash(F.col(bucketing.column)),
                               F.lit(bucketing.n))
            out = out.withColumn(BUCKET_COLUMN, bucket_id)
            keys = [*partition_by, BUCKET_COLUMN]
            out = out.hint("rebalance", *keys).drop(BUCKET_COLUMN)
        elif spread:
            # the hint takes names only, so expressions become columns for it
            extra = {f"__spread_{i}": c for i, c in enumerate(spread)
                     if isinstance(c, Column)}
            names = [c for c in spread if isinstance(c, str)]
            out = out.withColumns(extra).hint("rebalance", *names, *extra).drop(*extra)
        if observation is not None:
            # behind the shuffle, whose tasks may run again
            out = out.observe(observation, F.count(F.lit(1)).alias("rows"))
        writer = out.write.format(fmt).mode("errorifexists")
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if bucketing is not None:
            writer = writer.bucketBy(bucketing.n, bucketing.column)
        writer.saveAsTable(self.qualified(staged))
        return staged

    def repair(self, table: str) -> None:
        if self.partition_columns(table):
            self.spark.sql(f"MSCK REPAIR TABLE {self.qualified(table)}")

    def count(self, table: str) -> int:
        return self.table(table).count()

    def swap_in(self, staged: str, table: str,
                expected_rows: int | None = None) -> None:
        """Replace ``table`` with ``staged``.

        The old table is renamed aside (and repaired), the staged one renamed
        in (and repaired), the result recounted against ``expected_rows``, and
        only then is the old table dropped.  On a mismatch the old table is
        restored and :class:`SwapError` raised.
        """
        if expected_rows is None:
            expected_rows = self.count(staged)
        replaces = self.recover(table)
        self._mark(staged, WHOLE)
        old = None
        if replaces:
            old = f"{table}__old_{_suffix()}"
            self._rename(table, old, WHOLE)
        self._rename(staged, table, None)
        seen = self.count(table)
        if seen != expected_rows:
            self._rename(table, staged, None)
            if old is not None:
                self._rename(old, table, None)
            raise SwapError(
                f"{table}: {seen} rows visible after the swap, "
                f"{expected_rows} staged")
        if old is not None:
            self.spark.sql(f"DROP TABLE {self.qualified(old)}")

    def write(self, df: DataFrame, table: str, *, fmt: str = "orc",
              partition_by: Sequence[str] = (),
              bucketing: Bucketing | None = None,
              spread: Sequence[str | Column] | None = None,
              properties: dict[str, str] | None = None,
              options: dict[str, str] | None = None,
              check: Callable[[DataFrame], None] | None = None) -> DataFrame:
        """Replace ``table`` with the rows of ``df`` and return it read back.

        ``check`` receives the staged table before the swap and raises to
        abandon the write, leaving the current table untouched.
        """
        written = Observation(f"rows_{_suffix()}")
        staged = self.stage(df, table, fmt=fmt, partition_by=partition_by,
                            bucketing=bucketing, spread=spread,
                            options=options, observation=written)
        self.set_properties(staged, properties or {})
        if check is not None:
            check(self.table(staged))
        # rows counted while they were written, so no second scan is needed
        self.swap_in(staged, table, expected_rows=written.get["rows"])
        return self.table(table)

    def append(self, df: DataFrame, table: str, *, fmt: str = "orc",
               partition_by: Sequence[str] = ()) -> DataFrame:
        """Append rows, creating the table on first use."""
        self.recover(table)
        writer = df.write.format(fmt).mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.qualified(table))
        return self.table(table)

    # -- listing -------------------------------------------------------------
    def list_partitions(self, table: str) -> DataFrame:
        """Partitions of ``table`` as ``column=value`` rows."""
        return self.spark.sql(
            f"SHOW PARTITIONS {self.qualified(self._readable(table) or table)}")
