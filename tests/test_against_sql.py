"""Each job compared, row for row, with its DuckDB statement over the same
raw tables: the regular small scale and the odd copy (nulls, repeated rows,
repeated keys)."""

from __future__ import annotations

import pytest

from marquee.plans import (changes, curate, duckdb_sql as S, filmographies, loads,
                           quarantine, reports, timeline)
from tests.compare import assert_same

CASES = {
    "load_titles": (loads.load_titles, S.CURRENT_TITLES_SQL),
    "load_titles_compat": (loads.load_titles_compat, S.CURRENT_TITLES_COMPAT_SQL),
    "load_ratings": (loads.load_ratings, S.CURRENT_RATINGS_SQL),
    "load_persons": (loads.load_persons, S.CURRENT_PERSONS_SQL),
    "load_crew": (loads.load_crew, S.CURRENT_CREW_SQL),
    "load_principals": (loads.load_principals, S.CURRENT_PRINCIPALS_SQL),
    "load_episodes": (loads.load_episodes, S.CURRENT_EPISODES_SQL),
    "load_akas": (loads.load_akas, S.CURRENT_AKAS_SQL),
    "titles_per_type": (reports.titles_per_type, S.TITLES_PER_TYPE_SQL),
    "titles_per_family": (reports.titles_per_family, S.TITLES_PER_FAMILY_SQL),
    "films_per_year": (reports.films_per_year, S.FILMS_PER_YEAR_SQL),
    "films_per_year_and_genre": (reports.films_per_year_and_genre,
                                 S.FILMS_PER_YEAR_AND_GENRE_SQL),
    "ratings_by_family_and_decade": (reports.ratings_by_family_and_decade,
                                     S.RATINGS_BY_FAMILY_AND_DECADE_SQL),
    "top_voted_titles_per_genre": (reports.top_voted_titles_per_genre,
                                   S.TOP_VOTED_TITLES_PER_GENRE_SQL),
    "top_voted_films_per_year": (reports.top_voted_films_per_year,
                                 S.TOP_VOTED_FILMS_PER_YEAR_SQL),
    "missing_ratings_by_family": (reports.missing_ratings_by_family,
                                  S.MISSING_RATINGS_BY_FAMILY_SQL),
    "rating_histogram": (reports.rating_histogram, S.RATING_HISTOGRAM_SQL),
    "genre_share_by_year": (reports.genre_share_by_year,
                            S.GENRE_SHARE_BY_YEAR_SQL),
    "family_year_genre_rollup": (reports.family_year_genre_rollup,
                                 S.FAMILY_YEAR_GENRE_ROLLUP_SQL),
    "adult_share_by_year": (reports.adult_share_by_year,
                            S.ADULT_SHARE_BY_YEAR_SQL),
    "genre_cooccurrence": (reports.genre_cooccurrence, S.GENRE_COOCCURRENCE_SQL),
    "episodes_per_series_season": (reports.episodes_per_series_season,
                                   S.EPISODES_PER_SERIES_SEASON_SQL),
    "series_episode_gaps": (reports.series_episode_gaps,
                            S.SERIES_EPISODE_GAPS_SQL),
    "series_total_runtime": (reports.series_total_runtime,
                             S.SERIES_TOTAL_RUNTIME_SQL),
    "episode_parent_checks": (reports.episode_parent_checks,
                              S.EPISODE_PARENT_CHECKS_SQL),
    "localisation_coverage": (reports.localisation_coverage,
                              S.LOCALISATION_COVERAGE_SQL),
    "akas_per_region_language": (reports.akas_per_region_language,
                                 S.AKAS_PER_REGION_LANGUAGE_SQL),
    "crew_size_distribution": (reports.crew_size_distribution,
                               S.CREW_SIZE_DISTRIBUTION_SQL),
    "director_writer_overlap": (reports.director_writer_overlap,
                                S.DIRECTOR_WRITER_OVERLAP_SQL),
    "director_career_span": (reports.director_career_span,
                             S.DIRECTOR_CAREER_SPAN_SQL),
    "person_credit_counts": (reports.person_credit_counts,
                             S.PERSON_CREDIT_COUNTS_SQL),
    "age_at_release_by_category": (reports.age_at_release_by_category,
                                   S.AGE_AT_RELEASE_BY_CATEGORY_SQL),
    "credits_after_death": (reports.credits_after_death,
                            S.CREDITS_AFTER_DEATH_SQL),
    "known_for_not_credited": (reports.known_for_not_credited,
                               S.KNOWN_FOR_NOT_CREDITED_SQL),
    "character_name_counts": (reports.character_name_counts,
                              S.CHARACTER_NAME_COUNTS_SQL),
    "principals_ordering_gaps": (reports.principals_ordering_gaps,
                                 S.PRINCIPALS_ORDERING_GAPS_SQL),
    "person_genre_profile": (reports.person_genre_profile,
                             S.PERSON_GENRE_PROFILE_SQL),
    "title_profile": (reports.title_profile, S.TITLE_PROFILE_SQL),
    "reorganise_titles": (curate.reorganise_titles, S.CURATED_TITLES_SQL),
    "build_genre_bridge": (curate.build_genre_bridge, S.GENRE_BRIDGE_SQL),
    "list_partitions": (curate.list_partitions, S.TITLE_PARTITIONS_SQL),
    "replace_table_with_rebuild": (curate.replace_table_with_rebuild,
                                   S.FAMILY_COUNTS_SQL),
    "distinct_genres": (curate.distinct_genres, S.DISTINCT_GENRES_SQL),
    "genre_dimension": (curate.genre_dimension, S.GENRE_DIMENSION_SQL),
    "recode_genre_ids": (curate.recode_genre_ids, S.RECODED_GENRE_IDS_SQL),
    "titles_by_genre": (curate.titles_by_genre, S.TITLES_BY_GENRE_SQL),
    "titles_by_year": (curate.titles_by_year, S.TITLES_BY_YEAR_SQL),
    "titles_by_raw_type": (curate.titles_by_raw_type, S.TITLES_BY_RAW_TYPE_SQL),
    "person_title_bridge": (curate.person_title_bridge,
                            S.PERSON_TITLE_BRIDGE_SQL),
    "akas_by_locale": (curate.akas_by_locale, S.AKAS_BY_LOCALE_SQL),
    "titles_by_decade_and_family": (reports.titles_by_decade_and_family,
                                    S.TITLES_BY_DECADE_AND_FAMILY_SQL),
    "season_ratings": (reports.season_ratings, S.SEASON_RATINGS_SQL),
    "top_rated_films": (reports.top_rated_films, S.TOP_RATED_FILMS_SQL),
    "filmographies": (filmographies.filmographies, S.FILMOGRAPHIES_SQL),
    "catalogue_change_log": (changes.catalogue_change_log, S.CATALOGUE_CHANGE_LOG_SQL),
    "regional_catalogues": (curate.regional_catalogues, S.REGIONAL_CATALOGUES_SQL),
    "title_rating_timeline": (timeline.title_rating_timeline, S.TITLE_RATING_TIMELINE_SQL),
    "weekly_vote_chart": (timeline.weekly_vote_chart, S.WEEKLY_VOTE_CHART_SQL),
    "quarantine_bad_records": (quarantine.quarantine_bad_records, S.FAULTY_FIELDS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, folder, name):
    source = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same(job(spark, source), source, sql)
