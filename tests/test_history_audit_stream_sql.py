"""Audits, delivery-history jobs and streaming ingest compared with their
DuckDB statements."""

from __future__ import annotations

import pytest

from marquee.plans import audits, duckdb_sql as S, history
from marquee.streaming import ingest
from tests.compare import assert_same

CASES = {
    "primary_key_audit": (audits.primary_key_audit, S.PRIMARY_KEY_AUDIT_SQL),
    "foreign_key_audit": (audits.foreign_key_audit, S.FOREIGN_KEY_AUDIT_SQL),
    "daily_delivery_counts": (audits.daily_delivery_counts,
                              S.DAILY_DELIVERY_COUNTS_SQL),
    "load_quality_profile": (audits.load_quality_profile,
                             S.LOAD_QUALITY_PROFILE_SQL),
    "titles_as_of": (history.titles_as_of, S.TITLES_AS_OF_JULY_SQL),
    "title_version_history": (history.title_version_history,
                              S.TITLE_VERSION_HISTORY_SQL),
    "rating_history_deltas": (history.rating_history_deltas,
                              S.RATING_HISTORY_DELTAS_SQL),
    "daily_votes_added": (history.daily_votes_added, S.DAILY_VOTES_ADDED_SQL),
    "upsert_daily_deliveries": (history.upsert_daily_deliveries,
                                S.CURRENT_TITLES_SQL),
    "stream_ingest_titles": (ingest.stream_ingest_titles, S.CURRENT_TITLES_SQL),
    "stream_ratings_current": (ingest.stream_ratings_current,
                               S.CURRENT_RATINGS_SQL),
    "stream_family_counts": (ingest.stream_family_counts, S.FAMILY_COUNTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, folder, name):
    source = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same(job(spark, source), source, sql)
