"""Hand-written titles run through the curated layout and the original
reports, and partition values that need care when read back."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from marquee import specs
from marquee.plans import curate, loads, reports
from marquee.warehouse import Warehouse

TS = dt.datetime(2026, 6, 1, 3, 15)

# made-up titles; an empty cell is an empty field
ROWS = [
    ("tt0000001", "movie", "Lower Bound", "Été", "0", "2012", "\\N", "90", "Drama,Comedy"),
    ("tt0000002", "tvMovie", '"Upper Bound', "映画", "0", "2022", "\\N", "80", "Drama"),
    ("tt0000003", "movie", "Too Early", "Too Early", "1", "2011", "\\N", "n/a", "Drama"),
    ("tt0000004", "movie", "Too Late", "Too Late", "0", "2023", "\\N", "95", "Action"),
    ("tt0000005", "movie", "No Year", "No Year", "0", "\\N", "\\N", "\\N", "Drama"),
    ("tt0000006", "movie", "No Genre", "No Genre", "0", "2012", "\\N", "70", "\\N"),
    ("tt0000007", "tvMiniSeries", "Mini", "Mini", "0", "2015", "2015", "200", "Drama"),
    ("tt0000008", "tvSeries", "Show", "Show", "0", "2015", "2019", "30", "Comedy"),
    ("tt0000009", "tvEpisode", "One, Two", "One, Two", "0", "2016", "\\N", "30", "Comedy"),
    ("tt0000010", "videoGame", "Game", "Game", "TRUE", "2018", "\\N", "\\N", "Action"),
    ("tt0000011", "\\N", "No Type", "", "0", "2018", "\\N", "\\N", ""),
    ("tt1000000", "movie", "Nine", "Nine", "0", "2020", "\\N", "100", "Drama"),
    ("tt10000001", "movie", "Ten", "Ten", "0", "2021", "\\N", "100", "Action"),
]


def raw(spark):
    cols = ", ".join(f"{c} string" for c in specs.TITLES.raw_columns)
    return spark.createDataFrame([r + (TS,) for r in ROWS],
                                 f"{cols}, snapshot_ts timestamp")


def counts(df, *cols):
    return Counter({tuple(r[c] for c in cols): r["nb_record"]
                    for r in df.collect()})


def test_reports_on_golden_titles(spark):
    titles = loads.current(raw(spark), specs.TITLES)
    curated = curate.classify(titles)
    assert counts(reports.count_per_type(titles), "type") == Counter({
        ("movie",): 7, ("tvMovie",): 1, ("tvMiniSeries",): 1,
        ("tvSeries",): 1, ("tvEpisode",): 1, ("videoGame",): 1, (None,): 1})
    assert counts(reports.count_per_family(curated), "meta_type") == Counter({
        ("movie",): 8, ("short",): 1, ("series",): 2, ("game",): 2})
    assert counts(reports.count_films_per_year(curated), "startYear") == Counter({
        (2012,): 2, (None,): 1, (2011,): 1, (2020,): 1, (2021,): 1,
        (2022,): 1, (2023,): 1})
    bridge = curate.genre_rows(curated)
    want = Counter({(2012, "Comedy"): 1, (2012, "Drama"): 1, (2020, "Drama"): 1,
                    (2021, "Action"): 1, (2022, "Drama"): 1})
    assert counts(reports.count_films_per_year_and_genre(curated, bridge),
                  "startYear", "genre") == want
    assert counts(reports.count_films_per_year_and_genre_direct(curated),
                  "startYear", "genre") == want
    assert Counter(r["genre"] for r in bridge.collect()) == Counter(
        {"Action": 3, "Comedy": 3, "Drama": 6})
    flags = Counter(r["isAdult"] for r in titles.collect())
    assert flags == Counter({True: 2, False: 11})
    compat = loads.current(raw(spark), specs.TITLES, compat=True)
    assert Counter(r["isAdult"] for r in compat.collect()) == Counter(
        {True: 1, None: 12})
    assert "tvMiniSeri" in {r["type"] for r in compat.collect()}


def test_stored_golden_titles_round_trip(spark):
    wh = Warehouse.fresh(spark, "test_golden")
    wh.write(loads.current(raw(spark), specs.TITLES), "movies")
    curated = curate.reorganise(wh)
    bridge = curate.build_bridge(wh)
    assert curated.count() == len(ROWS)
    assert counts(reports.count_films_per_year_and_genre(curated, bridge),
                  "startYear", "genre") == Counter({
        (2012, "Comedy"): 1, (2012, "Drama"): 1, (2020, "Drama"): 1,
        (2021, "Action"): 1, (2022, "Drama"): 1})


def test_partition_values_read_back_as_text(spark):
    wh = Warehouse.fresh(spark, "test_partition_values")
    rows = spark.createDataFrame(
        [("tt1", None), ("tt2", ""), ("tt3", "007"), ("tt4", "a/b"),
         ("tt5", "fr"), ("tt6", "FR")], "movie_id string, region string")
    back = wh.write(rows, "by_region", partition_by=["region"])
    got = {r["movie_id"]: r["region"] for r in back.collect()}
    assert got == {"tt1": None, "tt2": None, "tt3": "007", "tt4": "a/b",
                   "tt5": "fr", "tt6": "FR"}
    assert back.schema["region"].dataType.simpleString() == "string"
