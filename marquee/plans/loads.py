"""Load jobs: raw dump → current record per key → typed table.

Each dump is a delivery history.  The typed table holds, for every key, the
decoded row of its latest delivery.  The current record is chosen on the raw
text (a per-key window limit, applied partially before the shuffle), and only the
surviving rows are decoded, inside generated code, before the ORC write.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee import specs
from marquee.functions.decode import decode_columns
from marquee.operators.current import latest_per_key
from marquee.plans.erasure import ERASED, without_erased
from marquee.sources.delimited import dump_files, read_dump
from marquee.sources.raw import read_raw
from marquee.warehouse import Warehouse

#: Column of stored tables that keeps the text of a record's position.
POSITION_TEXT = "ordering_text"


def decode(raw: DataFrame, spec: specs.TableSpec,
           compat: bool = False) -> DataFrame:
    """Typed rows of raw dump rows (no deduplication)."""
    return raw.select(*decode_columns(spec, compat=compat))


def current(raw: DataFrame, spec: specs.TableSpec, compat: bool = False,
            as_of=None, position_text: bool = False) -> DataFrame:
    """Typed current record of every key of a raw delivery history.

    Records with a position are told apart by its text, since several texts can
    decode to one number or to none.  With ``position_text`` it is kept.
    """
    rows = latest_per_key(raw, spec.raw_key, as_of=as_of)
    kept = [F.col(c).alias(POSITION_TEXT) for c in spec.raw_key[1:] if position_text]
    return rows.select(*decode_columns(spec, compat=compat), *kept)


def current_table(spark: SparkSession, source_dir: str,
                  spec: specs.TableSpec, compat: bool = False,
                  files: bool = False, as_of=None,
                  position_text: bool = False) -> DataFrame:
    """The typed current records of one dump, from Parquet or, with
    ``files``, from tab-separated dump files."""
    raw = (read_dump(spark, dump_files(source_dir, spec), spec) if files
           else read_raw(spark, source_dir, spec))
    return current(raw, spec, compat, as_of, position_text)


def record_key(spec: specs.TableSpec) -> list[str]:
    """Columns that tell the records of a stored table apart."""
    return [spec.key[0], *[POSITION_TEXT for _ in spec.raw_key[1:]]]


def with_record_key(stored: DataFrame, spec: specs.TableSpec) -> DataFrame:
    """A stored table with its record key.  Where the texts of positions were not
    kept, the numbers stand in for them."""
    missing = set(record_key(spec)) - set(stored.columns)
    return stored.withColumns({c: F.col(spec.key[1]).cast("string") for c in missing})


def key_properties(spec: specs.TableSpec) -> dict[str, str]:
    """Informational, unenforced keys kept as table properties."""
    props = {}
    if spec.primary_key:
        props["marquee.primary_key"] = ",".join(spec.primary_key)
    for i, fk in enumerate(spec.foreign_keys):
        props[f"marquee.foreign_key.{i}"] = fk
    return props


def provision_catalog(warehouse: Warehouse, compat: bool = False) -> None:
    """Create the database and the seven typed ORC tables if they do not
    exist yet, with their unenforced keys as table properties.  Idempotent:
    existing tables and their rows are left as they are."""
    warehouse.provision()
    for spec in specs.ALL_SPECS:
        if warehouse.exists(spec.table):
            continue
        props = key_properties(spec)
        body = ", ".join(f"'{k}' = '{v}'" for k, v in sorted(props.items()))
        extra = f" TBLPROPERTIES ({body})" if body else ""
        warehouse.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {warehouse.qualified(spec.table)} "
            f"({spec.ddl}) USING orc{extra}")


def load_table(spark: SparkSession, source_dir: str, spec: specs.TableSpec,
               warehouse: Warehouse, compat: bool = False,
               table: str | None = None, files: bool = False,
               as_of=None, position_text: bool = False) -> DataFrame:
    """Replace the typed table of ``spec`` with the current decoded rows, those of
    erased people left out."""
    typed = without_erased(warehouse, current_table(
        spark, source_dir, spec, compat, files, as_of, position_text), spec)
    return warehouse.write(typed, table or spec.table,
                           properties=key_properties(spec))


def update_table(deliveries: DataFrame, spec: specs.TableSpec, warehouse: Warehouse,
                 table: str | None = None) -> DataFrame:
    """Bring the typed table of ``spec`` up to date with newly delivered raw
    rows; of each record the latest delivery stays.  The result is stored as
    ``table`` if that is given."""
    key = record_key(spec)
    stored = with_record_key(warehouse.table(spec.table), spec)
    # stored and new rows are compared at once, so new ones are moved once as well
    new = deliveries.select(*decode_columns(spec), *[
        F.col(c).alias(POSITION_TEXT) for c in spec.raw_key[1:]])
    if warehouse.exists(ERASED):
        # the latest version delivered tells whom a record is about
        new = without_erased(warehouse, latest_per_key(new, key), spec)
    merged = latest_per_key(stored.select(new.columns).unionByName(new), key)
    return warehouse.write(merged, table or spec.table,
                           properties=key_properties(spec))


def load_all(spark: SparkSession, source_dir: str, warehouse: Warehouse,
             compat: bool = False, parallel: int = 4,
             names: dict[str, str] | None = None,
             files: bool = False, as_of=None) -> dict[str, DataFrame]:
    """Load the seven dumps, ``parallel`` of them at a time (their Spark
    jobs share the cluster), and raise the first failure once the running
    loads have finished.  Each load replaces its table through a staged
    copy, so a failed run leaves every table readable and a rerun is
    idempotent.  ``names`` gives other names to some of the tables.  Texts of
    positions are kept, so that later deliveries find their records."""
    def one(spec: specs.TableSpec) -> DataFrame:
        return load_table(spark, source_dir, spec, warehouse, compat,
                          (names or {}).get(spec.table), files, as_of,
                          position_text=True)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = {spec.table: pool.submit(one, spec)
                   for spec in specs.ALL_SPECS}
        errors = [f.exception() for f in futures.values()]
    for error in errors:
        if error is not None:
            raise error
    return {name: f.result() for name, f in futures.items()}


def _load_job(spec: specs.TableSpec, label: str, compat: bool = False):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        wh = Warehouse.fresh(spark, label)
        return load_table(spark, source_dir, spec, wh, compat=compat)
    return job


def load_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed titles table holding each title's current record."""
    return _load_job(specs.TITLES, "load_titles")(spark, source_dir)


def load_titles_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles decoded as a Hive table with VARCHAR(n) columns would: text cut to
    its declared width, flags only as words.  Cut ids may collide."""
    return _load_job(specs.TITLES, "load_titles_compat", compat=True)(
        spark, source_dir)


def load_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed ratings: each rated title's current score and vote count."""
    return _load_job(specs.RATINGS, "load_ratings")(spark, source_dir)


def load_persons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed people table of each person's current record."""
    return _load_job(specs.PERSONS, "load_persons")(spark, source_dir)


def load_crew(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed director and writer lists per title."""
    return _load_job(specs.CREW, "load_crew")(spark, source_dir)


def load_principals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed ordered credits per title.

    Rows are keyed and shuffled by (title, position), never by person, so
    the one person holding a large share of all credits is spread over every
    task of the load.
    """
    return _load_job(specs.PRINCIPALS, "load_principals")(spark, source_dir)


def load_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed episode-to-series table."""
    return _load_job(specs.EPISODES, "load_episodes")(spark, source_dir)


def load_akas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed alternative titles, Unicode text kept intact."""
    return _load_job(specs.AKAS, "load_akas")(spark, source_dir)


def load_dump_files(spark: SparkSession, path: str, spec: specs.TableSpec,
                    warehouse: Warehouse, compat: bool = False,
                    table: str | None = None) -> DataFrame:
    """Load tab-separated dump files (plain or gzipped, one header line
    each) under ``path`` into the typed table of ``spec``: the same current
    records and decoding as a load from the Parquet dump."""
    typed = without_erased(warehouse, current(read_dump(spark, path, spec), spec, compat),
                           spec)
    return warehouse.write(typed, table or spec.table,
                           properties=key_properties(spec))


def ingest_title_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed titles table from title dump files arriving as gzipped and
    plain tab-separated files."""
    wh = Warehouse.fresh(spark, "gzip_dump_ingest")
    return load_dump_files(spark, path, specs.TITLES, wh)
