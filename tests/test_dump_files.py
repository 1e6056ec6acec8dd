"""A refresh from dump files equals one from the Parquet dumps."""

from __future__ import annotations

import gzip
import os

from marquee import specs
from marquee.operators.current import latest_per_key
from marquee.plans import curate, loads, refresh
from marquee.sources.raw import read_raw
from marquee.warehouse import Warehouse
from tests.conftest import data_root


def test_rows_of_dump_files_are_moved_once(spark, tmp_path):
    (tmp_path / "title.ratings.tsv").write_text("tconst\taverageRating\tnumVotes\nt1\t5.5\t7\n")
    rows = loads.current_table(spark, str(tmp_path), specs.RATINGS, files=True)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "RoundRobin" not in plan
    assert [tuple(r)[:3] for r in rows.collect()] == [("t1", 5.5, 7)]


def test_dump_lines_are_moved_without_copies_of_their_keys(spark, tmp_path):
    # made-up credits: repeated, short, without a position, and with an empty key
    lines = ["t1\t1\tp1\tself\t\\N\t\\N", "t1\t1\tp1\tself\t\\N\t\\N", "t1\t2", "t2", "\t1\tp3"]
    (tmp_path / "title.principals.tsv").write_text(
        "\n".join(["\t".join(specs.PRINCIPALS.header), *lines, "", ""]))
    rows = loads.current_table(spark, str(tmp_path), specs.PRINCIPALS, files=True)
    plan = rows._jdf.queryExecution().executedPlan()
    while "Exchange" != plan.nodeName():
        plan = plan.children().head() if plan.nodeName() != "AdaptiveSparkPlan" else (
            plan.inputPlan())
    moved = plan.output()
    assert [moved.apply(i).name() for i in range(moved.size())] == ["line", specs.SNAPSHOT]
    assert sorted((tuple(r)[:4] for r in rows.collect()), key=str) == [
        ("", 1, "p3", None), ("t1", 1, "p1", "self"), ("t1", 2, None, None),
        ("t2", None, None, None)]


def test_refresh_from_dump_files(spark, tmp_path):
    source = os.path.join(data_root(), "sf0.001")
    for k, spec in enumerate(specs.ALL_SPECS):
        rows = latest_per_key(read_raw(spark, source, spec), spec.raw_key).select(
            *spec.raw_columns).collect()
        name = spec.raw_name.replace("_", ".", 1) + ".tsv"
        start = gzip.open if k % 2 else open
        with start(tmp_path / (name + ".gz" * (k % 2)), "wt", encoding="utf-8",
                   newline="\n") as out:
            out.write("\t".join(spec.raw_columns) + "\n")
            for row in rows:
                # a missing field is written as null marker, and every line
                # has one field more than the header
                out.write("\t".join("\\N" if v is None else v for v in row)
                          + "\textra\n")
    a, b = (Warehouse.fresh(spark, x) for x in ("from_files", "from_parquet"))
    refresh.refresh(spark, str(tmp_path), a, files=True)
    refresh.refresh(spark, source, b)
    tables = [s.table for s in specs.ALL_SPECS] + ["films_per_year_and_genre"]
    for table in tables:
        left, right = (w.table(table).drop(specs.SNAPSHOT) for w in (a, b))
        assert left.count() == right.count() > 0
        assert left.exceptAll(right).isEmpty(), table
    quoted = a.table(curate.TITLES).where("primaryTitle like '\"%'")
    assert quoted.count() == b.table(curate.TITLES).where(
        "primaryTitle like '\"%'").count()
    drama = curate.bridge(a, genre="Drama")
    plan = drama._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: []" not in plan
    assert drama.count() == curate.bridge(a).where("genre = 'Drama'").count() > 0
