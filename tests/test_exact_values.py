"""Values that must survive storage and decoding unchanged."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marquee.functions.decode import to_float, to_int
from marquee.functions.text import _match_key
from marquee.plans import curate, history, reports
from marquee.warehouse import Warehouse


def test_genres_keep_outer_spaces(spark):
    titles = spark.createDataFrame(
        [("a", [" Drama", "Drama", "Drama ", "", None])],
        "id string, genres array<string>")
    out = curate.write_distinct_genres(Warehouse.fresh(spark, "genres"), titles)
    assert {r[0] for r in out.collect()} == {" Drama", "Drama", "Drama ", "", None}


def test_numbers_end_with_their_digits(spark):
    df = spark.createDataFrame([("12\n",), ("12",)], "s string")
    rows = df.select(to_int(F.col("s"), trim=False), to_float(F.col("s"))).collect()
    assert [tuple(r) for r in rows] == [(None, None), (12, 12.0)]


def test_only_lists_of_strings_name_characters(spark):
    texts = ["[1,2]", "['S']", '["T"] junk', '[{"a":1}]', '["A", "B \\"x\\""]',
             '["A"]', "[]", None]
    rows = reports.character_names(spark.createDataFrame(
        [(f"t{i}", x) for i, x in enumerate(texts)],
        "tconst string, characters string")).collect()
    assert {r["character"]: r["nb_credits"] for r in rows} == {"A": 2, 'B "x"': 1}


def test_episode_gaps_of_a_very_large_number(spark):
    episodes = spark.createDataFrame(
        [("s", 1, 1), ("s", 1, 3_000_000)],
        "parent_movie string, seasonNumber int, episodeNumber int")
    gaps = reports.missing_episode_numbers(episodes)
    assert gaps.count() == 2_999_998


def test_letters_of_other_scripts_keep_their_marks():
    for a, b in (("กัน", "กิน"), ("का", "की"), ("かき", "がき")):
        assert _match_key(a) != _match_key(b)
    assert _match_key("???") is None and _match_key("!!!") is None
    assert _match_key("Élan vital") == _match_key("elan  VITAL")


def _raw(spark, rows):
    """Made-up raw title rows: (id, day, hour, title)."""
    return spark.createDataFrame(
        [(i, "movie", t, t, "0", "2000", "\\N", "90", "Drama",
          dt.datetime(2026, 6, day, hour)) for i, day, hour, t in rows],
        "tconst string, titleType string, primaryTitle string, "
        "originalTitle string, isAdult string, startYear string, endYear string, "
        "runtimeMinutes string, genres string, snapshot_ts timestamp")


def test_history_keeps_versions_closed_on_one_day(spark):
    rows = [("a", 1, 0, "A1"), ("b", 1, 0, "B1"), ("a", 2, 1, "A2"),
            ("b", 2, 5, "B2"), ("a", 2, 5, "A3")]
    want = sorted(map(tuple, history.version_intervals(_raw(spark, rows)).select(
        *history.HISTORY_COLUMNS).collect()))
    wh = Warehouse.fresh(spark, "history")
    for part in (rows[:2], rows[2:3], rows[3:4], rows[4:], rows[2:3]):
        out = history.extend_history(wh, "h", _raw(spark, part))
    assert sorted(map(tuple, out.collect())) == want
