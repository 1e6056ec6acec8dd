"""Choosing current records by key leaves rows grouped for joins on it."""

from __future__ import annotations

from marquee import specs
from marquee.plans import loads


def test_titles_join_ratings_without_further_shuffles(spark, small_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        titles = loads.current_table(spark, small_dir, specs.TITLES)
        ratings = loads.current_table(spark, small_dir, specs.RATINGS)
        key = [f.name for f in specs.RATINGS.fields if f.source == "tconst"][0]
        joined = titles.join(ratings, titles["id"] == ratings[key])
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning") == 2
