"""Decoding rules on rows built here, odd values included, in both modes."""

from __future__ import annotations

import datetime as dt

from marquee import specs
from marquee.plans import loads

TS = dt.datetime(2026, 6, 1, 3, 15)
LATER = dt.datetime(2026, 6, 2, 3, 15)
EARLIER = dt.datetime(2026, 5, 31, 3, 15)


def titles_raw(spark, rows):
    cols = list(specs.TITLES.raw_columns) + ["snapshot_ts"]
    return spark.createDataFrame(rows, ", ".join(
        [f"{c} string" for c in specs.TITLES.raw_columns] + ["snapshot_ts timestamp"])
    ).select(*cols)


GOLDEN = [
    ("tt0000001", "movie", "Lower Bound", "Été", "0", "2012", "\\N", "90",
     "Drama,Comedy", TS),
    ("tt0000002", "tvMovie", '"Upper Bound', "映画", "0", "2022", "\\N", " 80",
     "Drama", TS),
    ("tt0000003", "movie", "Too Early", "Too Early", "1", "2011", "\\N", "n/a",
     "Drama,", TS),
    ("tt0000005", "movie", "No Year", "No Year", "0", "\\N", "\\N", "1.5",
     "Drama,Drama", TS),
    ("tt0000006", "movie", "No Genre", "No Genre", "0", "2012", "\\N", "70",
     "\\N", TS),
    ("tt0000007", "tvMiniSeries", "Mini", "Mini", "0", "2015", "2015", "200",
     "", TS),
    ("tt0000010", "videoGame", "Game", "Game", "TRUE", "2018", "\\N", "\\N",
     "Action,\\N", TS),
    # a line cut short: its trailing fields are missing
    ("tt0000011", "\\N", "No Type", "", "0", None, None, None, None, TS),
    ("tt10000001", "movie", "Ten", "Ten", "0", "-5", "\\N", "99999999999",
     "Action", TS),
    # an older version delivered later in the file, and a newer one
    ("tt0000001", "short", "Old", "Old", "0", "1999", "\\N", "1", "X", EARLIER),
    ("tt0000002", "movie", "New", "New", "false", "2023", "\\N", "81", "Drama",
     LATER),
]


def test_titles_default_mode(spark):
    out = {r["id"]: r for r in loads.current(titles_raw(spark, GOLDEN),
                                             specs.TITLES).collect()}
    assert len(out) == 9
    one = out["tt0000001"]
    assert (one["type"], one["originalTitle"], one["isAdult"]) == (
        "movie", "Été", False)
    two = out["tt0000002"]
    assert (two["type"], two["primaryTitle"], two["isAdult"],
            two["runtimeMinutes"]) == ("movie", "New", False, 81)
    assert out["tt0000003"]["runtimeMinutes"] is None
    assert out["tt0000003"]["genres"] == ["Drama", ""]
    assert out["tt0000005"]["startYear"] is None
    assert out["tt0000005"]["runtimeMinutes"] is None
    assert out["tt0000005"]["genres"] == ["Drama", "Drama"]
    assert out["tt0000006"]["genres"] is None
    assert out["tt0000007"]["genres"] == []
    assert out["tt0000010"]["isAdult"] is True
    assert out["tt0000010"]["genres"] == ["Action", None]
    short = out["tt0000011"]
    assert short["type"] is None and short["originalTitle"] == ""
    assert short["startYear"] is None and short["genres"] is None
    ten = out["tt10000001"]
    assert ten["startYear"] == -5 and ten["runtimeMinutes"] is None


def test_same_delivery_copies_keep_one_row(spark):
    rows = [GOLDEN[0], GOLDEN[0], GOLDEN[1]]
    assert loads.current(titles_raw(spark, rows), specs.TITLES).count() == 2


def test_titles_compat_mode(spark):
    rows = [r for r in GOLDEN if r[-1] == TS] + [
        ("tt1000000", "movie", "Nine", "Nine", "0", "2020", "\\N", "100",
         "Drama", TS),
        ("tt10000000", "movie", "Ten", "Ten", "true", "2021", "\\N", "100",
         "A" * 25, TS)]
    out = loads.current(titles_raw(spark, rows), specs.TITLES,
                        compat=True).collect()
    by_type = {r["type"] for r in out}
    assert "tvMiniSeri" in by_type
    cut = [r for r in out if r["id"] == "tt1000000"]
    assert len(cut) == 3          # tt1000000 and the two ten-character ids
    flags = {r["originalTitle"]: r["isAdult"] for r in out}
    assert flags["Mini"] is None  # '0' is not a word flag
    assert flags["Game"] is True
    long_genre = [r for r in out if r["genres"] and r["genres"][0].startswith("A")]
    assert all(g is None or len(g) <= 20 for r in long_genre for g in r["genres"])
    assert any(g == "A" * 20 for r in long_genre for g in r["genres"])


def test_other_dumps(spark):
    ratings = spark.createDataFrame(
        [("tt1", "7.3", " 10", TS), ("tt2", "7,3", "99999999999", TS),
         ("tt3", "\\N", "\\N", TS)],
        "tconst string, averageRating string, numVotes string, snapshot_ts timestamp")
    r = {x["id"]: x for x in loads.current(ratings, specs.RATINGS).collect()}
    assert abs(r["tt1"]["averageRating"] - 7.3) < 1e-6 and r["tt1"]["numVotes"] == 10
    assert r["tt2"]["averageRating"] is None and r["tt2"]["numVotes"] is None
    crew = spark.createDataFrame(
        [("tt1", "\\N", ""), ("tt2", "a,,b", "a,\\N")],
        "tconst string, directors string, writers string"
    ).withColumn("snapshot_ts", __import__("pyspark.sql.functions",
                                           fromlist=["lit"]).lit(TS))
    c = {x["movie_id"]: x for x in loads.current(crew, specs.CREW).collect()}
    assert c["tt1"]["directors"] is None and c["tt1"]["writers"] == []
    assert c["tt2"]["directors"] == ["a", "", "b"]
    assert c["tt2"]["writers"] == ["a", None]
    principals = spark.createDataFrame(
        [("tt1", "1", "nm1", "actor", "\\N", '["A, B","C"]', TS),
         ("tt1", "x", "nm2", "self", "\\N", "\\N", TS)],
        "tconst string, ordering string, nconst string, category string, "
        "job string, characters string, snapshot_ts timestamp")
    p = loads.current(principals, specs.PRINCIPALS).orderBy("person_id").collect()
    assert p[0]["characters"] == ['["A', ' B"', '"C"]']
    assert p[1]["ordering"] is None and p[1]["characters"] is None
