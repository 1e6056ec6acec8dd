"""Independent statements of what the catalogue jobs return, in DuckDB's SQL
dialect, over the raw dump tables registered as views under their own names
(``title_basics``, ``title_ratings`` ...).

They restate the decoding rules and report definitions without Spark, and
the test-suite compares each Spark job with its statement.  Jobs whose result
is approximate or iterative (sketches, PageRank) have none; their tests use
exact brute-force checks with a tolerance instead.
"""

from __future__ import annotations

from marquee import specs

NULL = "'\\N'"


def _txt(c: str) -> str:
    return f"nullif({c}, {NULL})"


def _int(c: str) -> str:
    v = f"trim({_txt(c)})"
    return (f"CASE WHEN regexp_full_match({v}, '-?[0-9]+') "
            f"THEN TRY_CAST({v} AS INTEGER) END")


def _uint(c: str, trim: bool = False) -> str:
    v = f"trim({_txt(c)})" if trim else _txt(c)
    return (f"CASE WHEN regexp_full_match({v}, '[0-9]+') "
            f"THEN TRY_CAST({v} AS INTEGER) END")


def _float(c: str) -> str:
    v = _txt(c)
    return (f"CASE WHEN regexp_full_match({v}, '[0-9]+([.][0-9]+)?') "
            f"THEN TRY_CAST({v} AS FLOAT) END")


def _flag(c: str, compat: bool = False) -> str:
    t, f = ("('true')", "('false')") if compat else ("('1','true')",
                                                     "('0','false')")
    v = f"lower({_txt(c)})"
    return f"CASE WHEN {v} IN {t} THEN true WHEN {v} IN {f} THEN false END"


def _list(c: str, null_items: bool = True, width: int | None = None) -> str:
    v = _txt(c)
    item = f"nullif(x, {NULL})" if null_items else "x"
    if width:
        item = f"substr({item}, 1, {width})"
    return (f"CASE WHEN {v} IS NULL THEN NULL "
            f"WHEN {v} = '' THEN []::VARCHAR[] "
            f"ELSE list_transform(string_split({v}, ','), lambda x: {item}) END")


def _latest(table: str, keys: str) -> str:
    return (f"SELECT * FROM {table} QUALIFY row_number() OVER "
            f"(PARTITION BY {keys} ORDER BY snapshot_ts DESC) = 1")


def _titles_select(compat: bool = False) -> str:
    def cut(expr: str, n: int) -> str:
        return f"substr({expr}, 1, {n})" if compat else expr
    return (f"{cut('tconst', 9)} AS id, {cut(_txt('titleType'), 10)} AS type, "
            f"{cut(_txt('primaryTitle'), 100)} AS primaryTitle, "
            f"{cut(_txt('originalTitle'), 100)} AS originalTitle, "
            f"{_flag('isAdult', compat)} AS isAdult, "
            f"{_int('startYear')} AS startYear, {_int('endYear')} AS endYear, "
            f"{_int('runtimeMinutes')} AS runtimeMinutes, "
            f"{_list('genres', True, 20 if compat else None)} AS genres, "
            "snapshot_ts")


TITLES_CTE = (f"titles AS (SELECT {_titles_select()} FROM "
              f"({_latest('title_basics', 'tconst')}))")

FAMILY_CASE = (
    "CASE WHEN type IN ('movie', 'tvMovie') THEN 'movie' "
    "WHEN type IN ('short', 'tvShort', 'tvMiniSeries', 'tvMiniSeri', 'video') "
    "THEN 'short' "
    "WHEN type IN ('tvSeries', 'tvEpisode', 'tvSpecial', 'tvPilot') "
    "THEN 'series' ELSE 'game' END")

CURATED_CTE = (f"{TITLES_CTE}, curated AS (SELECT *, {FAMILY_CASE} AS meta_type "
               "FROM titles)")

BRIDGE_CTE = ("bridge AS (SELECT id, unnest(genres) AS genre FROM curated "
              "WHERE genres IS NOT NULL)")

RATINGS_CTE = (
    f"ratings AS (SELECT tconst AS id, {_float('averageRating')} AS averageRating, "
    f"{_uint('numVotes', trim=True)} AS numVotes, snapshot_ts FROM "
    f"({_latest('title_ratings', 'tconst')}))")

PERSONS_CTE = (
    f"persons AS (SELECT nconst AS id, {_txt('primaryName')} AS name, "
    f"{_int('birthYear')} AS birthYear, {_int('deathYear')} AS deathYear, "
    f"{_list('primaryProfession')} AS primaryProfession, "
    f"{_list('knownForTitles')} AS knownForTitles, snapshot_ts FROM "
    f"({_latest('name_basics', 'nconst')}))")

CREW_CTE = (
    f"crew AS (SELECT tconst AS movie_id, {_list('directors')} AS directors, "
    f"{_list('writers')} AS writers, snapshot_ts FROM "
    f"({_latest('title_crew', 'tconst')}))")

PRINCIPALS_CTE = (
    f"principals AS (SELECT tconst AS movie_id, {_uint('ordering')} AS ordering, "
    f"{_txt('nconst')} AS person_id, {_txt('category')} AS category, "
    f"{_txt('job')} AS job, {_list('characters', False)} AS characters, "
    f"snapshot_ts FROM ({_latest('title_principals', 'tconst, ordering')}))")

EPISODES_CTE = (
    f"episodes AS (SELECT tconst AS movie_id, {_txt('parentTconst')} AS parent_movie, "
    f"{_int('seasonNumber')} AS seasonNumber, "
    f"{_int('episodeNumber')} AS episodeNumber, snapshot_ts FROM "
    f"({_latest('title_episode', 'tconst')}))")

AKAS_CTE = (
    f"akas AS (SELECT titleId AS movie_id, {_uint('ordering')} AS ordering, "
    f"{_txt('title')} AS title, {_txt('region')} AS region, "
    f"{_txt('language')} AS language, {_list('types', False)} AS types, "
    f"{_list('attributes', False)} AS attributes, "
    f"{_flag('isOriginalTitle')} AS isOriginalTitle, snapshot_ts FROM "
    f"({_latest('title_akas', 'titleId, ordering')}))")

# -- loads ------------------------------------------------------------------

CURRENT_TITLES_SQL = f"WITH {TITLES_CTE} SELECT * FROM titles"
CURRENT_TITLES_COMPAT_SQL = (
    f"SELECT {_titles_select(compat=True)} FROM "
    f"({_latest('title_basics', 'tconst')})")
CURRENT_RATINGS_SQL = f"WITH {RATINGS_CTE} SELECT * FROM ratings"
CURRENT_PERSONS_SQL = f"WITH {PERSONS_CTE} SELECT * FROM persons"
CURRENT_CREW_SQL = f"WITH {CREW_CTE} SELECT * FROM crew"
CURRENT_PRINCIPALS_SQL = f"WITH {PRINCIPALS_CTE} SELECT * FROM principals"
CURRENT_EPISODES_SQL = f"WITH {EPISODES_CTE} SELECT * FROM episodes"
CURRENT_AKAS_SQL = f"WITH {AKAS_CTE} SELECT * FROM akas"

# -- curated layout -----------------------------------------------------------

CURATED_TITLES_SQL = f"WITH {CURATED_CTE} SELECT * FROM curated"
GENRE_BRIDGE_SQL = f"WITH {CURATED_CTE}, {BRIDGE_CTE} SELECT id, genre FROM bridge"
TITLE_PARTITIONS_SQL = (
    f"WITH {CURATED_CTE} SELECT DISTINCT 'meta_type=' || meta_type AS partition "
    "FROM curated")
FAMILY_COUNTS_SQL = (
    f"WITH {CURATED_CTE} SELECT meta_type, count(*) AS nb_record FROM curated "
    "GROUP BY meta_type")
DISTINCT_GENRES_SQL = (
    f"WITH {CURATED_CTE}, {BRIDGE_CTE} SELECT DISTINCT genre FROM bridge")
GENRE_DIMENSION_SQL = (
    f"WITH {CURATED_CTE}, {BRIDGE_CTE} SELECT CAST(row_number() OVER "
    "(ORDER BY genre) AS INTEGER) AS genre_id, genre FROM "
    "(SELECT DISTINCT genre FROM bridge WHERE genre IS NOT NULL)")
RECODED_GENRE_IDS_SQL = (
    f"WITH {CURATED_CTE}, dim AS (SELECT CAST(row_number() OVER (ORDER BY genre) "
    "AS INTEGER) AS genre_id, genre FROM (SELECT DISTINCT unnest(genres) AS genre "
    "FROM titles WHERE genres IS NOT NULL) WHERE genre IS NOT NULL), "
    "items AS (SELECT id, unnest(genres) AS genre, "
    "unnest(generate_series(1, len(genres))) AS pos FROM titles "
    "WHERE len(genres) > 0) "
    "SELECT t.id, CASE WHEN t.genres IS NULL THEN NULL "
    "WHEN len(t.genres) = 0 THEN []::INTEGER[] "
    "ELSE (SELECT list(d.genre_id ORDER BY i.pos) FROM items i "
    "LEFT JOIN dim d ON i.genre = d.genre WHERE i.id = t.id) END AS genre_ids "
    "FROM titles t")
TITLES_BY_GENRE_SQL = (
    f"WITH {CURATED_CTE}, {BRIDGE_CTE}, dim AS (SELECT CAST(row_number() OVER "
    "(ORDER BY genre) AS INTEGER) AS genre_id, genre FROM (SELECT DISTINCT genre "
    "FROM bridge WHERE genre IS NOT NULL)) "
    "SELECT d.genre_id, b.genre, b.id AS tconst FROM bridge b "
    "JOIN dim d ON b.genre = d.genre")
TITLES_BY_YEAR_SQL = (
    f"WITH {TITLES_CTE} SELECT id, originalTitle, startYear FROM titles")
TITLES_BY_RAW_TYPE_SQL = (
    f"WITH {TITLES_CTE} SELECT id, nullif(type, '') AS type, primaryTitle, "
    "originalTitle, isAdult, startYear, endYear, runtimeMinutes, genres, "
    "snapshot_ts FROM titles")
PERSON_TITLE_BRIDGE_SQL = (
    f"WITH {PERSONS_CTE} SELECT person_id, movie_id FROM (SELECT id AS person_id, "
    "unnest(knownForTitles) AS movie_id FROM persons "
    "WHERE knownForTitles IS NOT NULL) WHERE movie_id IS NOT NULL")
AKAS_BY_LOCALE_SQL = (
    f"WITH {AKAS_CTE} SELECT movie_id, ordering, title, nullif(region, '') AS "
    "region, nullif(language, '') AS language, types, attributes, "
    "isOriginalTitle, snapshot_ts FROM akas")

# -- the original reports ---------------------------------------------------------

TITLES_PER_TYPE_SQL = (
    f"WITH {TITLES_CTE} SELECT type, count(*) AS nb_record FROM titles "
    "GROUP BY type")
TITLES_PER_FAMILY_SQL = FAMILY_COUNTS_SQL
FILMS_PER_YEAR_SQL = (
    f"WITH {CURATED_CTE} SELECT startYear, count(*) AS nb_record FROM curated "
    "WHERE meta_type = 'movie' GROUP BY startYear")
FILMS_PER_YEAR_AND_GENRE_SQL = (
    f"WITH {CURATED_CTE}, {BRIDGE_CTE}, recent AS (SELECT id, startYear FROM "
    "curated WHERE meta_type = 'movie' AND startYear BETWEEN 2012 AND 2022) "
    "SELECT startYear, genre, count(*) AS nb_record FROM recent "
    "JOIN bridge USING (id) GROUP BY startYear, genre")

# -- ratings ---------------------------------------------------------------------

RATINGS_BY_FAMILY_AND_DECADE_SQL = (
    f"WITH {CURATED_CTE}, {RATINGS_CTE} SELECT meta_type, "
    "CAST(floor(startYear / 10) * 10 AS INTEGER) AS decade, count(*) AS nb_titles, "
    "CAST(sum(numVotes) AS BIGINT) AS total_votes, CASE WHEN sum(numVotes) <> 0 THEN "
    "sum(CAST(averageRating AS DOUBLE) * numVotes) / sum(numVotes) END "
    "AS weighted_rating FROM curated JOIN ratings USING (id) "
    "WHERE startYear IS NOT NULL AND averageRating IS NOT NULL "
    "AND numVotes IS NOT NULL GROUP BY 1, 2")
TOP_VOTED_TITLES_PER_GENRE_SQL = (
    f"WITH {TITLES_CTE}, {RATINGS_CTE}, m AS (SELECT DISTINCT id, primaryTitle, "
    "unnest(genres) AS genre FROM titles WHERE genres IS NOT NULL) "
    "SELECT genre, rank, id, primaryTitle, numVotes FROM (SELECT m.genre, "
    "CAST(row_number() OVER (PARTITION BY m.genre ORDER BY r.numVotes DESC, "
    "m.id) AS INTEGER) AS rank, m.id, m.primaryTitle, r.numVotes FROM m "
    "JOIN ratings r USING (id) WHERE m.genre IS NOT NULL AND m.genre <> '' "
    "AND r.numVotes IS NOT NULL) WHERE rank <= 10")
TOP_VOTED_FILMS_PER_YEAR_SQL = (
    f"WITH {CURATED_CTE}, {RATINGS_CTE} SELECT * FROM (SELECT startYear, "
    "CAST(row_number() OVER (PARTITION BY startYear ORDER BY numVotes DESC, id) "
    "AS INTEGER) AS rank, id, primaryTitle, numVotes, averageRating "
    "FROM curated JOIN ratings USING (id) WHERE meta_type = 'movie' "
    "AND startYear IS NOT NULL AND numVotes IS NOT NULL) WHERE rank <= 5")
MISSING_RATINGS_BY_FAMILY_SQL = (
    f"WITH {CURATED_CTE}, {RATINGS_CTE} SELECT meta_type, count(*) AS nb_titles, "
    "count(*) FILTER (WHERE id IN (SELECT id FROM ratings)) AS nb_rated, "
    "count(*) FILTER (WHERE id NOT IN (SELECT id FROM ratings)) AS nb_unrated "
    "FROM curated GROUP BY meta_type")
RATING_HISTOGRAM_SQL = (
    f"WITH {RATINGS_CTE} SELECT CAST(floor(averageRating) AS INTEGER) AS bucket, "
    "count(*) AS nb_titles, CAST(coalesce(sum(numVotes), 0) AS BIGINT) AS total_votes "
    "FROM ratings WHERE averageRating IS NOT NULL GROUP BY 1")

# -- genres and years --------------------------------------------------------------

GENRE_SHARE_BY_YEAR_SQL = (
    f"WITH {CURATED_CTE}, {BRIDGE_CTE}, c AS (SELECT startYear, genre, "
    "count(*) AS nb_record FROM curated JOIN bridge USING (id) "
    "WHERE meta_type = 'movie' AND startYear IS NOT NULL GROUP BY 1, 2) "
    "SELECT startYear, genre, nb_record, nb_record / sum(nb_record) OVER "
    "(PARTITION BY startYear) AS share FROM c")
FAMILY_YEAR_GENRE_ROLLUP_SQL = (
    f"WITH {CURATED_CTE}, {BRIDGE_CTE}, m AS (SELECT meta_type, startYear, genre "
    "FROM curated JOIN bridge USING (id)) "
    "SELECT 0 AS level, meta_type, startYear, genre, count(*) AS nb_record "
    "FROM m GROUP BY 2, 3, 4 UNION ALL "
    "SELECT 1, meta_type, startYear, NULL, count(*) FROM m GROUP BY 2, 3 "
    "UNION ALL SELECT 2, meta_type, NULL, NULL, count(*) FROM m GROUP BY 2 "
    "UNION ALL SELECT 3, NULL, NULL, NULL, count(*) FROM m")
ADULT_SHARE_BY_YEAR_SQL = (
    f"WITH {TITLES_CTE} SELECT startYear, count(*) AS nb_titles, "
    "count(*) FILTER (WHERE isAdult) AS nb_adult, "
    "count(*) FILTER (WHERE isAdult) / count(*) AS share FROM titles "
    "WHERE startYear IS NOT NULL GROUP BY startYear")
GENRE_COOCCURRENCE_SQL = (
    f"WITH {TITLES_CTE}, s AS (SELECT DISTINCT id, unnest(genres) AS g FROM "
    "titles WHERE genres IS NOT NULL), f AS (SELECT * FROM s WHERE g IS NOT NULL "
    "AND g <> '') SELECT a.g AS genre_a, b.g AS genre_b, count(*) AS nb_titles "
    "FROM f a JOIN f b ON a.id = b.id AND a.g < b.g GROUP BY 1, 2")

# -- series and episodes ------------------------------------------------------------

EPISODES_PER_SERIES_SEASON_SQL = (
    f"WITH {TITLES_CTE}, {EPISODES_CTE} SELECT e.parent_movie, e.seasonNumber, "
    "count(*) AS nb_episodes, min(e.episodeNumber) AS min_episode, "
    "max(e.episodeNumber) AS max_episode, any_value(t.primaryTitle) AS "
    "series_title FROM episodes e LEFT JOIN titles t ON t.id = e.parent_movie "
    "GROUP BY 1, 2")
SERIES_EPISODE_GAPS_SQL = (
    f"WITH {EPISODES_CTE}, k AS (SELECT * FROM episodes WHERE seasonNumber IS "
    "NOT NULL AND episodeNumber IS NOT NULL), s AS (SELECT parent_movie, "
    "seasonNumber, max(episodeNumber) AS m FROM k GROUP BY 1, 2 HAVING m >= 1), "
    "c AS (SELECT parent_movie, seasonNumber, CAST(unnest(generate_series(1, m)) "
    "AS INTEGER) AS episodeNumber FROM s) SELECT * FROM c WHERE NOT EXISTS "
    "(SELECT 1 FROM k WHERE k.parent_movie IS NOT DISTINCT FROM c.parent_movie "
    "AND k.seasonNumber = c.seasonNumber AND k.episodeNumber = c.episodeNumber)")
SERIES_TOTAL_RUNTIME_SQL = (
    f"WITH {TITLES_CTE}, {EPISODES_CTE} SELECT e.parent_movie, count(*) AS "
    "nb_episodes, count(t.runtimeMinutes) AS nb_timed, CAST(sum(t.runtimeMinutes) "
    "AS BIGINT) AS total_runtime FROM episodes e LEFT JOIN titles t ON t.id = e.movie_id "
    "GROUP BY 1")
EPISODE_PARENT_CHECKS_SQL = (
    f"WITH {TITLES_CTE}, {EPISODES_CTE} SELECT e.movie_id, e.parent_movie, "
    "CASE WHEN t.id IS NULL THEN 'unknown_parent' ELSE 'parent_not_series' END "
    "AS issue, t.type AS parent_type FROM episodes e LEFT JOIN titles t "
    "ON t.id = e.parent_movie WHERE t.id IS NULL OR t.type IS NULL "
    "OR t.type NOT IN ('tvSeries', 'tvMiniSeries')")

# -- alternative titles ----------------------------------------------------------

LOCALISATION_COVERAGE_SQL = (
    f"WITH {AKAS_CTE}, p AS (SELECT movie_id, count(DISTINCT CASE WHEN region "
    "<> '' THEN region END) AS nb_regions, count(*) AS nb_akas FROM akas "
    "GROUP BY 1) SELECT CAST(row_number() OVER (ORDER BY nb_regions DESC, "
    "nb_akas DESC, movie_id) AS INTEGER) AS rank, movie_id, nb_regions, nb_akas "
    "FROM p ORDER BY rank LIMIT 100")
AKAS_PER_REGION_LANGUAGE_SQL = (
    f"WITH {AKAS_CTE} SELECT region, language, count(*) AS nb_akas, "
    "count(DISTINCT movie_id) AS nb_titles FROM akas GROUP BY 1, 2")

# -- crew and credits -------------------------------------------------------------

CREW_SIZE_DISTRIBUTION_SQL = (
    f"WITH {CREW_CTE} SELECT CAST(len(directors) AS INTEGER) AS nb_directors, "
    "CAST(len(writers) AS INTEGER) AS nb_writers, count(*) AS nb_titles "
    "FROM crew GROUP BY 1, 2")
DIRECTOR_WRITER_OVERLAP_SQL = (
    f"WITH {CREW_CTE}, d AS (SELECT movie_id, unnest(directors) AS p FROM crew "
    "WHERE directors IS NOT NULL), w AS (SELECT movie_id, unnest(writers) AS p "
    "FROM crew WHERE writers IS NOT NULL) SELECT DISTINCT d.movie_id, "
    "d.p AS person_id FROM d JOIN w ON d.movie_id = w.movie_id AND d.p = w.p "
    "WHERE d.p IS NOT NULL AND d.p <> ''")
DIRECTOR_CAREER_SPAN_SQL = (
    f"WITH {TITLES_CTE}, {PERSONS_CTE}, {CREW_CTE}, d AS (SELECT DISTINCT "
    "movie_id, p FROM (SELECT movie_id, unnest(directors) AS p FROM crew WHERE "
    "directors IS NOT NULL) WHERE p IS NOT NULL AND p <> '') "
    "SELECT d.p AS person_id, any_value(n.name) AS name, count(*) AS nb_titles, "
    "min(t.startYear) AS first_year, max(t.startYear) AS last_year FROM d "
    "LEFT JOIN titles t ON t.id = d.movie_id LEFT JOIN persons n ON n.id = d.p "
    "GROUP BY d.p")
PERSON_CREDIT_COUNTS_SQL = (
    f"WITH {PRINCIPALS_CTE} SELECT person_id, category, count(*) AS nb_credits, "
    "count(DISTINCT movie_id) AS nb_titles FROM principals GROUP BY 1, 2")
AGE_AT_RELEASE_BY_CATEGORY_SQL = (
    f"WITH {TITLES_CTE}, {PERSONS_CTE}, {PRINCIPALS_CTE}, a AS (SELECT "
    "p.category, t.startYear - n.birthYear AS age FROM principals p "
    "JOIN titles t ON t.id = p.movie_id JOIN persons n ON n.id = p.person_id "
    "WHERE t.startYear IS NOT NULL AND n.birthYear IS NOT NULL) "
    "SELECT category, count(*) AS nb_credits, CAST(min(age) AS INTEGER) AS "
    "min_age, CAST(max(age) AS INTEGER) AS max_age, avg(age) AS avg_age "
    "FROM a GROUP BY 1")
CREDITS_AFTER_DEATH_SQL = (
    f"WITH {TITLES_CTE}, {PERSONS_CTE}, {PRINCIPALS_CTE} SELECT p.movie_id, "
    "p.ordering, p.person_id, p.category, n.deathYear, t.startYear FROM "
    "principals p JOIN titles t ON t.id = p.movie_id JOIN persons n "
    "ON n.id = p.person_id WHERE n.deathYear IS NOT NULL "
    "AND t.startYear > n.deathYear")
KNOWN_FOR_NOT_CREDITED_SQL = (
    f"WITH {PERSONS_CTE}, {PRINCIPALS_CTE}, k AS (SELECT DISTINCT person_id, "
    "movie_id FROM (SELECT id AS person_id, unnest(knownForTitles) AS movie_id "
    "FROM persons WHERE knownForTitles IS NOT NULL) WHERE movie_id IS NOT NULL) "
    "SELECT * FROM k WHERE NOT EXISTS (SELECT 1 FROM principals p WHERE "
    "p.person_id = k.person_id AND p.movie_id = k.movie_id)")
CHARACTER_NAME_COUNTS_SQL = (
    "WITH cur AS (" + _latest("title_principals", "tconst, ordering") + "), "
    "j AS (SELECT tconst, ordering, CASE WHEN json_valid(characters) AND "
    "json_type(characters) = 'ARRAY' THEN "
    "CAST(json_transform(characters, '[\"VARCHAR\"]') AS VARCHAR[]) END AS "
    "names FROM cur), c AS (SELECT DISTINCT tconst, ordering, unnest(names) AS "
    "character FROM j WHERE names IS NOT NULL) SELECT character, count(*) AS "
    "nb_credits, count(DISTINCT tconst) AS nb_titles FROM c WHERE character IS "
    "NOT NULL GROUP BY 1")
PRINCIPALS_ORDERING_GAPS_SQL = (
    f"WITH {PRINCIPALS_CTE}, g AS (SELECT movie_id, count(*) AS nb_credits, "
    "count(*) FILTER (WHERE ordering IS NULL) AS nb_null, max(ordering) AS "
    "max_ordering, min(ordering) AS mn, count(DISTINCT ordering) AS nd FROM "
    "principals GROUP BY 1) SELECT movie_id, nb_credits, nb_null, max_ordering "
    "FROM g WHERE NOT (nb_null = 0 AND mn = 1 AND max_ordering = nb_credits "
    "AND nd = nb_credits)")
PERSON_GENRE_PROFILE_SQL = (
    f"WITH {TITLES_CTE}, {PRINCIPALS_CTE}, g AS (SELECT DISTINCT id, "
    "unnest(genres) AS genre FROM titles WHERE genres IS NOT NULL) "
    "SELECT p.person_id, g.genre, count(DISTINCT p.movie_id) AS nb_titles "
    "FROM principals p JOIN g ON g.id = p.movie_id WHERE p.person_id IS NOT "
    "NULL AND g.genre IS NOT NULL AND g.genre <> '' GROUP BY 1, 2")
TITLE_PROFILE_SQL = (
    f"WITH {CURATED_CTE}, {RATINGS_CTE}, {PRINCIPALS_CTE}, {AKAS_CTE}, "
    f"{EPISODES_CTE}, {CREW_CTE} SELECT c.id, c.primaryTitle, c.meta_type, "
    "c.startYear, r.averageRating, r.numVotes, "
    "(SELECT count(*) FROM principals p WHERE p.movie_id = c.id) AS nb_credits, "
    "(SELECT count(DISTINCT person_id) FROM principals p WHERE p.movie_id = c.id) "
    "AS nb_people, (SELECT count(*) FROM akas a WHERE a.movie_id = c.id) AS "
    "nb_akas, (SELECT count(*) FROM episodes e WHERE e.parent_movie = c.id) AS "
    "nb_episodes, CAST(len(w.directors) AS INTEGER) AS nb_directors FROM "
    "curated c LEFT JOIN ratings r ON r.id = c.id LEFT JOIN crew w "
    "ON w.movie_id = c.id")
COCREDIT_PAIRS_SQL = (
    f"WITH {PRINCIPALS_CTE}, c AS (SELECT DISTINCT movie_id, person_id FROM "
    "principals WHERE person_id IS NOT NULL) SELECT a.person_id AS person_a, "
    "b.person_id AS person_b, count(*) AS nb_titles FROM c a JOIN c b ON "
    "a.movie_id = b.movie_id AND a.person_id < b.person_id GROUP BY 1, 2 "
    "HAVING count(*) >= 2")

# -- audits ---------------------------------------------------------------------

PRIMARY_KEY_AUDIT_SQL = (
    "SELECT 'movies' AS table_name, 'repeat' AS kind, tconst AS key, snapshot_ts, "
    "count(*) AS nb_record FROM title_basics GROUP BY tconst, snapshot_ts "
    "HAVING count(*) > 1 UNION ALL "
    "SELECT 'persons', 'repeat', nconst, snapshot_ts, count(*) FROM name_basics "
    "GROUP BY nconst, snapshot_ts HAVING count(*) > 1 UNION ALL "
    "SELECT 'movies', 'collision', substr(tconst, 1, 9), NULL, "
    "count(DISTINCT tconst) FROM title_basics GROUP BY 3 "
    "HAVING count(DISTINCT tconst) > 1 UNION ALL "
    "SELECT 'persons', 'collision', substr(nconst, 1, 9), NULL, "
    "count(DISTINCT nconst) FROM name_basics GROUP BY 3 "
    "HAVING count(DISTINCT nconst) > 1")
FOREIGN_KEY_AUDIT_SQL = (
    f"WITH {TITLES_CTE}, {RATINGS_CTE}, {PERSONS_CTE}, {CREW_CTE}, "
    f"{PRINCIPALS_CTE}, {EPISODES_CTE}, {AKAS_CTE}, "
    "m AS (SELECT id FROM titles), n AS (SELECT id FROM persons), "
    "k AS (SELECT unnest(knownForTitles) AS v FROM persons WHERE knownForTitles "
    "IS NOT NULL) "
    "SELECT 'ratings.id -> movies.id' AS relation, count(*) FILTER (WHERE id IS "
    "NOT NULL AND id NOT IN (SELECT id FROM m)) AS nb_orphan FROM ratings "
    "UNION ALL SELECT 'crew.movie_id -> movies.id', count(*) FILTER (WHERE "
    "movie_id IS NOT NULL AND movie_id NOT IN (SELECT id FROM m)) FROM crew "
    "UNION ALL SELECT 'principals.movie_id -> movies.id', count(*) FILTER (WHERE "
    "movie_id IS NOT NULL AND movie_id NOT IN (SELECT id FROM m)) FROM principals "
    "UNION ALL SELECT 'principals.person_id -> persons.id', count(*) FILTER "
    "(WHERE person_id IS NOT NULL AND person_id NOT IN (SELECT id FROM n)) FROM "
    "principals UNION ALL SELECT 'episodes.movie_id -> movies.id', count(*) "
    "FILTER (WHERE movie_id IS NOT NULL AND movie_id NOT IN (SELECT id FROM m)) "
    "FROM episodes UNION ALL SELECT 'episodes.parent_movie -> movies.id', "
    "count(*) FILTER (WHERE parent_movie IS NOT NULL AND parent_movie NOT IN "
    "(SELECT id FROM m)) FROM episodes UNION ALL SELECT "
    "'akas.movie_id -> movies.id', count(*) FILTER (WHERE movie_id IS NOT NULL "
    "AND movie_id NOT IN (SELECT id FROM m)) FROM akas UNION ALL SELECT "
    "'persons.knownForTitles -> movies.id', count(*) FILTER (WHERE v IS NOT NULL "
    "AND v NOT IN (SELECT id FROM m)) FROM k")


def _delivery_counts(table: str, keys: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, r.snapshot_ts, r.nb_rows, r.nb_keys, "
        "r.nb_rows - r.nb_distinct AS nb_repeats, coalesce(f.nb_new, 0) AS "
        f"nb_new_keys FROM (SELECT snapshot_ts, count(*) AS nb_rows, "
        f"count(DISTINCT ({keys})) AS nb_keys, (SELECT count(*) FROM (SELECT "
        f"DISTINCT * FROM {table} d WHERE d.snapshot_ts = o.snapshot_ts)) AS "
        f"nb_distinct FROM {table} o GROUP BY snapshot_ts) r LEFT JOIN (SELECT "
        f"first_ts, count(*) AS nb_new FROM (SELECT {keys}, min(snapshot_ts) AS "
        f"first_ts FROM {table} GROUP BY {keys}) GROUP BY first_ts) f "
        "ON f.first_ts = r.snapshot_ts")


DAILY_DELIVERY_COUNTS_SQL = " UNION ALL ".join(
    _delivery_counts(t, k) for t, k in (
        ("title_basics", "tconst"), ("title_ratings", "tconst"),
        ("name_basics", "nconst"), ("title_crew", "tconst"),
        ("title_principals", "tconst, ordering"), ("title_episode", "tconst"),
        ("title_akas", "titleId, ordering")))

# -- history ----------------------------------------------------------------------

TITLES_AS_OF_JULY_SQL = (
    f"SELECT {_titles_select()} FROM (SELECT * FROM title_basics WHERE "
    "snapshot_ts <= TIMESTAMPTZ '2026-07-01 00:00:00+00' QUALIFY row_number() "
    "OVER (PARTITION BY tconst ORDER BY snapshot_ts DESC) = 1)")
TITLE_VERSION_HISTORY_SQL = (
    "WITH v AS (SELECT * FROM title_basics QUALIFY row_number() OVER "
    "(PARTITION BY tconst, snapshot_ts) = 1) SELECT tconst AS id, snapshot_ts "
    "AS valid_from, lead(snapshot_ts) OVER (PARTITION BY tconst ORDER BY "
    "snapshot_ts) AS valid_to, lead(snapshot_ts) OVER (PARTITION BY tconst "
    f"ORDER BY snapshot_ts) IS NULL AS is_current, {_txt('titleType')} AS type, "
    f"{_txt('primaryTitle')} AS primaryTitle, {_int('runtimeMinutes')} AS "
    "runtimeMinutes FROM v")
RATING_VERSIONS_CTE = (
    f"v AS (SELECT tconst, snapshot_ts, {_float('averageRating')} AS rating, "
    f"{_uint('numVotes', trim=True)} AS votes FROM (SELECT * FROM title_ratings "
    "QUALIFY row_number() OVER (PARTITION BY tconst, snapshot_ts) = 1))")
RATING_HISTORY_DELTAS_SQL = (
    f"WITH {RATING_VERSIONS_CTE}, e AS (SELECT tconst, count(*) AS nb_versions, "
    "arg_min({'r': rating, 'v': votes}, snapshot_ts) AS f, "
    "arg_max({'r': rating, 'v': votes}, snapshot_ts) AS l FROM v GROUP BY 1) "
    "SELECT tconst AS id, nb_versions, f.r AS first_rating, f.v AS first_votes, "
    "l.r AS last_rating, l.v AS last_votes, CAST(l.v AS BIGINT) - f.v AS "
    "vote_change FROM e")
DAILY_VOTES_ADDED_SQL = (
    f"WITH {RATING_VERSIONS_CTE}, p AS (SELECT *, lag(snapshot_ts) OVER w AS "
    "prev_ts, lag(votes) OVER w AS prev_votes FROM v WINDOW w AS (PARTITION BY "
    "tconst ORDER BY snapshot_ts)) SELECT snapshot_ts, count(*) FILTER (WHERE "
    "prev_ts IS NULL) AS nb_new, count(*) FILTER (WHERE prev_ts IS NOT NULL) AS "
    "nb_updated, CAST(coalesce(sum(CASE WHEN votes IS NULL THEN 0 WHEN prev_ts IS "
    "NULL THEN votes WHEN prev_votes IS NULL THEN 0 ELSE votes - prev_votes "
    "END), 0) AS BIGINT) AS votes_added FROM p GROUP BY 1")

# -- load-impact profile -------------------------------------------------------


def _unparsable(f) -> str:
    """Condition for text that should be a number or flag and is none."""
    c = f'"{f.source}"'
    decoded = {specs.INT: _int, specs.UINT: _uint, specs.FLOAT: _float,
               specs.FLAG: _flag, specs.UINT_TRIM: lambda x: _uint(x, trim=True)}
    if f.kind not in decoded:
        return "false"
    return (f"({c} IS NOT NULL AND {c} <> {NULL} AND {c} <> '' "
            f"AND ({decoded[f.kind](c)}) IS NULL)")


def _profile_column(table: str, f) -> str:
    c = f'"{f.source}"'
    numeric = f.kind in specs.NUMERIC_KINDS or f.kind == specs.FLAG
    unparsable = f"count(*) FILTER (WHERE {_unparsable(f)})"
    if f.width is None or numeric:
        over = "CAST(0 AS BIGINT)"
    elif f.kind in specs.LIST_KINDS:
        over = (f"count(*) FILTER (WHERE list_bool_or(list_transform("
                f"string_split({c}, ','), lambda x: length(x) > {f.width})))")
    else:
        over = f"count(*) FILTER (WHERE length({c}) > {f.width})"
    return (f"SELECT '{table}' AS table_name, '{f.source}' AS column_name, "
            f"count(*) AS nb_rows, count(*) FILTER (WHERE {c} = {NULL}) AS "
            f"nb_marker, count(*) FILTER (WHERE {c} IS NULL) AS nb_missing, "
            f"count(*) FILTER (WHERE {c} = '') AS nb_empty, {unparsable} AS "
            f"nb_unparsable, {over} AS nb_over_width, count(*) FILTER (WHERE "
            f"regexp_matches({c}, '[^\\x00-\\x7F]')) AS nb_non_ascii "
            f"FROM {table}")


def _load_quality_profile_sql() -> str:
    return " UNION ALL ".join(_profile_column(s.raw_name, f)
                              for s in specs.ALL_SPECS for f in s.fields)


LOAD_QUALITY_PROFILE_SQL = _load_quality_profile_sql()

# -- single records and fields -----------------------------------------------------


def _record(spec) -> str:
    key, *position = spec.raw_key
    return (f"'{spec.raw_name}' AS table_name, {key} AS record_key, "
            f"{position[0] if position else 'CAST(NULL AS VARCHAR)'} AS ordering, "
            "snapshot_ts")


def _field_changes(spec, column: str) -> str:
    keys = ", ".join(spec.raw_key)
    return (f"SELECT {_record(spec)}, '{column}' AS column_name, old_value, new_value "
            f"FROM (SELECT {keys}, snapshot_ts, {_txt(column)} AS new_value, "
            f"lag({_txt(column)}) OVER w AS old_value, row_number() OVER w AS n FROM "
            f"(SELECT DISTINCT * FROM {spec.raw_name}) WINDOW w AS (PARTITION BY {keys} "
            "ORDER BY snapshot_ts)) WHERE n > 1 AND old_value IS DISTINCT FROM new_value")


CATALOGUE_CHANGE_LOG_SQL = " UNION ALL ".join(
    _field_changes(s, c) for s in specs.ALL_SPECS for c in s.raw_columns
    if c not in s.raw_key)
FAULTY_FIELDS_SQL = " UNION ALL ".join(
    f"SELECT {_record(s)}, '{f.source}' AS column_name, CASE WHEN \"{f.source}\" IS NULL "
    f"THEN 'missing' ELSE 'unparsable' END AS issue, \"{f.source}\" AS value FROM "
    f"(SELECT DISTINCT * FROM {s.raw_name}) WHERE \"{f.source}\" IS NULL OR "
    f"{_unparsable(f)}" for s in specs.ALL_SPECS for f in s.fields)

# -- seasons, decades, best films and filmographies ---------------------------------

TITLES_BY_DECADE_AND_FAMILY_SQL = (
    f"WITH {CURATED_CTE}, {RATINGS_CTE}, r AS (SELECT *, id IN (SELECT id FROM ratings) "
    "AS rated FROM curated) SELECT CAST(floor(startYear / 10) * 10 AS INTEGER) AS decade, "
    "meta_type, count(*) AS nb_titles, count(*) FILTER (WHERE rated) AS nb_rated, "
    "count(*) FILTER (WHERE rated) / count(*) AS rated_share FROM r GROUP BY 1, 2")
SEASON_RATINGS_SQL = (
    f"WITH {TITLES_CTE}, {RATINGS_CTE}, {EPISODES_CTE}, s AS (SELECT parent_movie, "
    "seasonNumber, count(*) AS nb_rated, avg(CAST(averageRating AS DOUBLE)) AS "
    "mean_rating FROM episodes e JOIN ratings r ON e.movie_id = r.id WHERE parent_movie "
    "IS NOT NULL AND seasonNumber IS NOT NULL AND averageRating IS NOT NULL GROUP BY 1, 2) "
    "SELECT parent_movie, seasonNumber, primaryTitle AS series_title, nb_rated, "
    "mean_rating, lag(mean_rating) OVER (PARTITION BY parent_movie ORDER BY seasonNumber) "
    "AS previous_rating FROM s LEFT JOIN titles ON id = parent_movie")
TOP_RATED_FILMS_SQL = (
    f"WITH {CURATED_CTE}, {RATINGS_CTE}, f AS (SELECT id, primaryTitle, startYear, "
    "averageRating, numVotes, CAST(averageRating AS DOUBLE) AS r FROM curated JOIN ratings "
    "USING (id) WHERE meta_type = 'movie' AND averageRating IS NOT NULL AND numVotes IS "
    "NOT NULL), s AS (SELECT *, (numVotes * r + 100 * (SELECT avg(r) FROM f)) / "
    "(numVotes + 100) AS score FROM f) SELECT CAST(row_number() OVER (ORDER BY score DESC, "
    "numVotes DESC, id) AS INTEGER) AS rank, id, primaryTitle, startYear, averageRating, "
    "numVotes, score FROM s QUALIFY rank <= 250")
FILMOGRAPHIES_SQL = (
    f"WITH {TITLES_CTE}, {RATINGS_CTE}, {PERSONS_CTE}, cur AS ("
    + _latest("title_principals", "tconst, ordering") + "), c AS (SELECT nconst, tconst, "
    f"{_txt('category')} AS category, CASE WHEN json_valid(characters) AND "
    "json_type(characters) = 'ARRAY' THEN CAST(json_transform(characters, "
    f"'[\"VARCHAR\"]') AS VARCHAR[]) ELSE [] END AS names FROM cur WHERE nconst <> {NULL}), "
    "g AS (SELECT nconst, tconst, list_sort(list_distinct(list(category))) AS categories, "
    "list_sort(list_distinct(flatten(list(names)))) AS characters FROM c GROUP BY 1, 2) "
    "SELECT nconst AS person_id, p.name, tconst AS movie_id, t.primaryTitle, t.startYear, "
    "categories, characters, r.averageRating FROM g LEFT JOIN persons p ON p.id = nconst "
    "LEFT JOIN titles t ON t.id = tconst LEFT JOIN ratings r ON r.id = tconst")


def _recent_film_genres(deliveries: str, later: str) -> str:
    return (f"SELECT startYear, unnest(genres) AS genre, {later} AS later FROM (SELECT *, "
            f"{FAMILY_CASE} AS meta_type FROM (SELECT {_titles_select()} FROM (SELECT * FROM "
            f"title_basics WHERE {deliveries} QUALIFY row_number() OVER (PARTITION BY tconst "
            "ORDER BY snapshot_ts DESC) = 1))) WHERE meta_type = 'movie' AND startYear "
            "BETWEEN 2012 AND 2022 AND genres IS NOT NULL")


FILMS_BEFORE_AND_AFTER_JULY_SQL = (
    "SELECT startYear, genre, count(*) FILTER (WHERE NOT later) AS nb_before, count(*) "
    "FILTER (WHERE later) AS nb_after FROM (" + _recent_film_genres(
        "snapshot_ts <= TIMESTAMPTZ '2026-07-01 00:00:00+00'", "false") + " UNION ALL "
    + _recent_film_genres("true", "true") + ") GROUP BY 1, 2")


def _withdrawn(spec) -> str:
    """What became of the records that one table's faulty deliveries brought."""
    key = ", ".join(spec.raw_key)
    day = "CAST(snapshot_ts AT TIME ZONE 'UTC' AS DATE)"
    return (
        f"SELECT '{spec.raw_name}' AS table_name, count(*) AS nb_delivered, "
        "count(*) FILTER (WHERE latest = DATE '2026-06-15' AND earliest < latest) "
        "AS nb_restored, count(*) FILTER (WHERE latest = DATE '2026-06-15' "
        "AND earliest = latest) AS nb_removed, "
        "count(*) FILTER (WHERE latest > DATE '2026-06-15') AS nb_superseded "
        f"FROM (SELECT {key}, min({day}) AS earliest, max({day}) AS latest "
        f"FROM {spec.raw_name} GROUP BY {key} "
        f"HAVING bool_or({day} = DATE '2026-06-15'))")


WITHDRAWN_DELIVERY_SQL = " UNION ALL ".join(map(_withdrawn, specs.ALL_SPECS))

ERASED_PEOPLE_SQL = (
    f"WITH {PERSONS_CTE}, {PRINCIPALS_CTE}, {CREW_CTE} SELECT person_id, "
    "(SELECT count(*) FROM persons WHERE id = person_id) AS nb_records, "
    "(SELECT count(*) FROM principals p WHERE p.person_id = e.person_id) AS nb_credits, "
    "(SELECT count(*) FROM crew WHERE list_contains(directors, person_id)) AS nb_directed, "
    "(SELECT count(*) FROM crew WHERE list_contains(writers, person_id)) AS nb_written "
    "FROM unnest(['nm39990001', 'nm40000020', 'nm40000033', 'nm00000000']) e(person_id)")

REGIONAL_CATALOGUES_SQL = (
    f"WITH {TITLES_CTE}, {RATINGS_CTE}, {AKAS_CTE}, locals AS (SELECT "
    "translate(trim(region, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') "
    "AS region, movie_id, coalesce(list_sort(list(DISTINCT title) FILTER (WHERE title IS NOT "
    "NULL)), []) AS local_titles FROM akas WHERE trim(region, ' ') <> '' GROUP BY 1, 2) "
    "SELECT region, movie_id, local_titles, primaryTitle, startYear, genres, averageRating, "
    "numVotes FROM locals LEFT JOIN titles t ON t.id = movie_id "
    "LEFT JOIN ratings r ON r.id = movie_id")

TITLE_RATING_TIMELINE_SQL = (
    f"WITH d AS (SELECT DISTINCT ON (tconst, snapshot_ts) tconst AS id, snapshot_ts AS ts, "
    f"{_txt('titleType')} AS type, {_txt('primaryTitle')} AS primaryTitle, "
    f"{_int('startYear')} AS startYear FROM title_basics), "
    f"r AS (SELECT DISTINCT ON (tconst, snapshot_ts) tconst AS id, snapshot_ts AS ts, "
    f"{_float('averageRating')} AS averageRating, {_uint('numVotes', trim=True)} AS numVotes "
    "FROM title_ratings), "
    "m AS (SELECT id, ts FROM d UNION SELECT id, ts FROM r), "
    "i AS (SELECT id, ts, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS until FROM m) "
    "SELECT i.id, i.ts AS valid_from, until AS valid_to, type, primaryTitle, startYear, "
    "averageRating, numVotes FROM i ASOF JOIN d ON i.id = d.id AND i.ts >= d.ts "
    "ASOF LEFT JOIN r ON i.id = r.id AND i.ts >= r.ts")

WEEKLY_VOTE_CHART_SQL = (
    f"WITH {TITLES_CTE}, v AS (SELECT tconst AS id, snapshot_ts AS ts, CAST(date_trunc('week', "
    f"snapshot_ts AT TIME ZONE 'UTC') AS DATE) AS week, {_uint('numVotes', trim=True)} AS votes "
    "FROM title_ratings WHERE votes IS NOT NULL), "
    "w AS (SELECT CAST(unnest(generate_series(min(week), max(week), INTERVAL 7 DAY)) AS DATE) "
    "AS week FROM v), "
    "e AS (SELECT w.week, i.id, coalesce((SELECT arg_max(votes, ts) FROM v WHERE v.id = i.id "
    "AND v.week <= w.week), 0) AS votes FROM w, (SELECT DISTINCT id FROM v) i), "
    "g AS (SELECT week, id, votes - lag(votes) OVER (PARTITION BY id ORDER BY week) AS gained "
    "FROM e), c AS (SELECT week, row_number() OVER (PARTITION BY week ORDER BY gained DESC, id) "
    "AS rank, id, gained FROM g WHERE gained > 0 QUALIFY rank <= 100) "
    "SELECT c.week, c.rank, c.id, primaryTitle, c.gained AS votes_gained, p.rank AS previous_rank, "
    "(SELECT count(*) FROM c o WHERE o.id = c.id AND o.week <= c.week) AS weeks_on_chart "
    "FROM c LEFT JOIN c p ON p.id = c.id AND p.week = c.week - 7 LEFT JOIN titles t ON t.id = c.id")
