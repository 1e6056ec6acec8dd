"""Salted joins give the same rows as plain joins, for every join kind."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from marquee.operators import components
from marquee.operators.skew import hot_keys, salted_join


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, how):
    # made-up rows: one key holds most of the large side, one key has no
    # lookup row, and one row has a null key
    big = spark.createDataFrame(
        [("h", i) for i in range(200)] + [("a", 1), ("a", 1), ("b", 2),
                                           ("z", 3), (None, 4)],
        "k string, v int")
    lookup = spark.createDataFrame([("h", "H"), ("a", "A"), ("b", "B")],
                                   "k string, name string")
    hot = hot_keys(big, "k", share=0.5)
    assert hot == ["h"]
    plain = Counter(tuple(r) for r in big.join(lookup, "k", how).collect())
    salted = Counter(tuple(r) for r in
                     salted_join(big, lookup, "k", how, hot=hot,
                                 salts=8).collect())
    assert salted == plain


def test_links_of_a_hub_are_dealt_to_all_tasks(spark, monkeypatch):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    monkeypatch.setattr(components, "HUB", 1000)
    try:
        # node 5000000 is linked to 200,000 others, which form pairs besides
        edges = spark.range(200_000).selectExpr("5000000L as src", "id * 2 as dst").union(
            spark.range(200_000).selectExpr("id * 2 as src", "id * 2 + 1 as dst"))
        links = components.both_ways(edges)
        hubs = hot_keys(links, "src", min_rows=components.HUB)
        assert hubs == [5_000_000]
        spread = components.with_least(links, hubs).where("src = 5000000").groupBy(
            F.spark_partition_id()).count().collect()
        assert len(spread) > 4 and max(r["count"] for r in spread) < 100_000
        labels = components.component_labels(edges)
        assert labels.count() == 400_001
        assert labels.where("component != 0").isEmpty()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
