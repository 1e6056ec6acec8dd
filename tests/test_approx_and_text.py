"""Sketch-based reports against exact answers, and the text keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.functions.text import fold, fold_name, tokens
from marquee.plans import reports, text


def test_approx_distinct_people_within_five_percent(spark, small_dir):
    principals = reports.principals_of(spark, small_dir)
    titles = reports.titles_of(spark, small_dir)
    approx = dict(reports.approx_people_per_year(principals, titles).collect())
    years = titles.where(F.col("startYear").isNotNull()).select(
        F.col("id").alias("movie_id"), "startYear")
    exact = dict(principals.where(F.col("person_id").isNotNull())
                 .join(years, "movie_id").groupBy("startYear")
                 .agg(F.count_distinct("person_id")).collect())
    assert set(approx) == set(exact)
    for year, n in exact.items():
        assert abs(approx[year] - n) <= 0.05 * n


def test_runtime_quantiles_rank_error(spark, small_dir):
    curated = reports.curated_of(spark, small_dir)
    got = {r["meta_type"]: r for r in
           reports.runtime_quantiles(curated).collect()}
    values = {}
    for r in curated.where(F.col("runtimeMinutes").isNotNull()).select(
            "meta_type", "runtimeMinutes").collect():
        values.setdefault(r[0], []).append(r[1])
    for family, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[family]["nb_timed"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[family][col]
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_fold_and_tokens(spark):
    df = spark.createDataFrame(
        [("ﬁlm",), ("FILM",), ("ＦＩＬＭ",), ("  Ça  va,  L'été ",), (None,)],
        "t string")
    out = df.select(fold("t").alias("f"), fold_name("t").alias("n"),
                    tokens(fold("t")).alias("w")).collect()
    assert [r["f"] for r in out[:3]] == ["film", "film", "film"]
    assert out[3]["n"] == "ça va, l'été"
    assert out[3]["w"] == ["ça", "va", "l", "été"]
    assert out[4]["f"] is None


def test_duplicate_person_candidates(spark):
    # made-up people: the same name in other case, width and spacing
    persons = spark.createDataFrame(
        [("nm1", "Ana  Lima", 1970), ("nm2", " ANA LIMA", 1970),
         ("nm3", "Ａｎａ Lima", 1970), ("nm4", "Ana Lima", 1971),
         ("nm5", "Anà Lima", 1970), ("nm6", None, 1970)],
        "id string, name string, birthYear int")
    rows = text.duplicate_candidates(persons).collect()
    assert [(r["norm_name"], r["birthYear"], r["nb_persons"], r["person_ids"])
            for r in rows] == [("ana lima", 1970, 3, ["nm1", "nm2", "nm3"])]


def test_rating_model_beats_the_mean_on_held_out_titles(spark, small_dir):
    from marquee.plans import model
    rated, unrated = model.labelled(spark, small_dir)
    rmse, baseline = model.held_out_rmse(rated)
    assert rmse <= baseline * 1.01
    scored = model.predict_average_rating(spark, small_dir)
    stats = scored.agg(F.count("*"), F.min("predicted_rating"),
                       F.max("predicted_rating")).first()
    assert stats[0] == unrated.count()
    assert 1.0 <= stats[1] <= stats[2] <= 10.0


def test_rating_model_learns_a_clear_pattern(spark):
    from marquee.plans import model
    # made-up titles: dramas rate 8 and comedies 4, a little more with each credit
    rated = spark.createDataFrame(
        [(f"tt{i}", "movie", 0.0, ["Drama" if i % 2 else "Comedy"], 1990.0 + i % 30,
          None if i % 7 == 0 else 90.0, float(i % 5), 1.0, 4.0 + 4 * (i % 2) + i % 5 / 10)
         for i in range(600)],
        "id string, meta_type string, adult double, genre_list array<string>, "
        "startYear double, runtimeMinutes double, nb_credits double, nb_akas double, "
        "averageRating double")
    rmse, baseline = model.held_out_rmse(rated)
    assert baseline > 1.5
    assert rmse < 0.2 * baseline


def test_aka_links(spark):
    # made-up titles and alternative titles
    titles = spark.createDataFrame(
        [("tt1", "Moscow Nights", "Москва"), ("tt2", "The Café", "The Café")],
        "id string, primaryTitle string, originalTitle string")
    akas = spark.createDataFrame(
        [("tt1", 1, "MOSKVA"), ("tt1", 2, "Moscow Night"),
         ("tt1", 3, "Nuits de Moscou"), ("tt2", 1, "the cafe"),
         ("tt2", 2, "ＴＨＥ　ＣＡＦＥ!"), ("tt3", 1, "Lost"), ("tt2", 3, None)],
        "movie_id string, ordering int, title string")
    got = {(r["movie_id"], r["ordering"]): r["link"]
           for r in text.aka_links(akas, titles).collect()}
    assert got == {("tt1", 1): "same", ("tt1", 2): "close",
                   ("tt1", 3): "different", ("tt2", 1): "same",
                   ("tt2", 2): "same", ("tt3", 1): "unknown work"}


def test_word_index_and_duplicates_match_python(spark, odd_dir):
    import unicodedata
    from collections import defaultdict

    import regex

    titles = reports.titles_of(spark, odd_dir)
    akas = reports.akas_of(spark, odd_dir)
    word = regex.compile(r"[\p{L}\p{M}\p{Nd}]+")
    want = set()
    for r in titles.select("id", "primaryTitle", "originalTitle").collect():
        for t in (r[1], r[2]):
            if t is not None:
                folded = unicodedata.normalize("NFKC", t).casefold()
                want |= {(w, r[0]) for w in word.findall(folded)}
    for r in akas.select("movie_id", "title").collect():
        if r[1] is not None:
            folded = unicodedata.normalize("NFKC", r[1]).casefold()
            want |= {(w, r[0]) for w in word.findall(folded)}
    got = {(r[0], r[1]) for r in text.word_index(titles, akas).collect()}
    assert got == want

    persons = reports.persons_of(spark, odd_dir)
    groups = defaultdict(set)
    for r in persons.select("id", "name", "birthYear").collect():
        if r[1] is not None and r[2] is not None:
            key = " ".join(unicodedata.normalize("NFKC", r[1]).casefold().split())
            groups[(key, r[2])].add(r[0])
    expected = {(k, y, len(ids), tuple(sorted(ids)))
                for (k, y), ids in groups.items() if len(ids) >= 2}
    found = {(r[0], r[1], r[2], tuple(r[3])) for r in
             text.duplicate_candidates(persons).collect()}
    assert found == expected
