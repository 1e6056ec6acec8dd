"""Tab-separated dump files, plain or gzipped, read in one scan.

Each file starts with one header line; fields are separated by tabs, list
items by commas, and nothing is quoted, so a leading ``"`` is an ordinary
character.  The reader takes every line whole as a single text column (with
a separator that never occurs in the data), skips each file's header and any
blank line, then splits on tabs and binds fields by position: a short line
is padded with nulls and extra fields are ignored.

Gzip files cannot be split, so a large one is read by a single task; the
rows are spread over the cluster right after the scan so that decoding and
everything downstream runs in parallel.  They are spread by their record key:
the reading task need not sort them first, and Spark can pick the current row
of each record without moving them again.

The delivery time of a file's rows is a file-level attribute taken from its
path (``delivery_us=<microseconds since the epoch>``), or else the time the
file was last changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import specs

# A separator that never occurs in a dump line, so each line is one field.
LINE_SEPARATOR = "\u0001\u0002\u0003"
DELIVERY_PATTERN = r"delivery_us=([0-9]+)"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every non-blank, non-header line of the dump files under ``path``,
    with the file it came from."""
    return (spark.read.schema("line string")
                 .option("sep", LINE_SEPARATOR)
                 .option("header", "true")
                 .option("quote", "")
                 .option("escape", "")
                 .option("lineSep", "\n")
                 .option("ignoreLeadingWhiteSpace", "false")
                 .option("ignoreTrailingWhiteSpace", "false")
                 .option("recursiveFileLookup", "true")
                 .csv(path)
                 .select("line", F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.file_modification_time").alias("changed")))


def read_dump(spark: SparkSession, path: str, spec: specs.TableSpec,
              partitions: int | None = None) -> DataFrame:
    """Raw dump rows (the raw schema of ``spec`` plus ``snapshot_ts``) from
    the tab-separated files under ``path``."""
    lines = read_lines(spark, path).where(
        F.col("line").isNotNull() & (F.col("line") != ""))
    fields = F.split(F.col("line"), "\t", -1)
    column = {name: F.get(fields, i) for i, name in enumerate(spec.raw_columns)}
    micros = F.regexp_extract("file", DELIVERY_PATTERN, 1)
    stamp = F.when(micros != "", F.timestamp_micros(micros.cast("bigint"))
                   ).otherwise(F.col("changed"))
    # whole lines are moved; a key column beside them would be sent twice
    spread = lines.select("line", stamp.alias(specs.SNAPSHOT)).repartition(
        *[partitions] * bool(partitions), *[column[name] for name in spec.raw_key])
    return spread.select(*[value.alias(name) for name, value in column.items()],
                         specs.SNAPSHOT)


def dump_files(source_dir: str, spec: specs.TableSpec) -> str:
    """Where the files of one dump lie: ``title_basics`` arrives as
    ``title.basics.tsv``, with ``.gz`` if compressed."""
    return f"{source_dir.rstrip('/')}/{spec.raw_name.replace('_', '.', 1)}.tsv*"
