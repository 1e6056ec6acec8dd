"""Raw dump tables as delivered: one Parquet table per dump, every column a
string holding the field's text, plus the delivery time ``snapshot_ts``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from marquee import specs


def raw_schema(spec: specs.TableSpec) -> T.StructType:
    """Fixed schema of a raw dump; nothing is inferred."""
    fields = [T.StructField(c, T.StringType(), True) for c in spec.raw_columns]
    fields.append(T.StructField(specs.SNAPSHOT, T.TimestampType(), True))
    return T.StructType(fields)


def raw_path(source_dir: str, spec: specs.TableSpec) -> str:
    return os.path.join(source_dir, f"{spec.raw_name}.parquet")


def read_raw(spark: SparkSession, source_dir: str,
             spec: specs.TableSpec) -> DataFrame:
    """All delivered rows of one dump, repeats and late rows included."""
    return spark.read.schema(raw_schema(spec)).parquet(raw_path(source_dir, spec))
