"""URL filter: rules for hosts and paths, and a logistic regression over hashed
character n-grams for the URLs that no rule covers.  All steps are Spark
expressions and Spark ML."""

from __future__ import annotations

import string
import uuid
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.url_examples import example_urls
from marquee.session import ensure_checkpoint_dir

ALLOW, BLOCK = "allow", "block"

#: (host and path prefix, verdict).
RULES = (("org/", ALLOW), ("example.org/es/", BLOCK), ("example.org/en/1", BLOCK),
         ("com/fr/", ALLOW), ("com/de/", BLOCK))


def with_host_and_path(pages: DataFrame, url_column: str = "url") -> DataFrame:
    """``pages`` with ``host`` (A-Z lower-cased) and ``path``, both empty
    without ``://``; columns of these names are replaced."""
    url = F.coalesce(F.col(url_column), F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.regexp_replace(
        url, r"(?s)^.*?://", "")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({
        "host": F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path})


def matching_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """(rule, verdict) of the longest rule whose host is the URL's or a parent
    of it and whose path begins the URL's; null without one."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        host, slash, path = rule.partition("/")
        fits = (F.endswith(F.concat(F.lit("."), "host"), F.lit(f".{host}"))
                & F.startswith("path", F.lit(slash + path)))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"),
                                      F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _characters(pages: DataFrame) -> DataFrame:
    marked = F.concat(F.lit("^"), "host", F.lit(" "), "path", F.lit("$"))
    return pages.withColumn("characters", F.filter(
        F.split(marked, ""), lambda c: c != ""))


def fit_url_model(labelled: DataFrame, n: int = 4, buckets: int = 1 << 16,
                  max_rows: int = 20_000):
    """A model of ``labelled`` (host, path, verdict), learned from at most
    ``max_rows`` distinct URLs chosen by hash; None unless both verdicts
    occur."""
    sample = (labelled.select("host", "path", "verdict").distinct()
                      .orderBy(F.xxhash64("host", "path"), "host", "path", "verdict")
                      .limit(max_rows)
                      .withColumn("blocked", (F.col("verdict") == BLOCK).cast("double")))
    if sample.select("blocked").distinct().count() < 2:
        return None
    stages = [NGram(n=n, inputCol="characters", outputCol="grams"),
              HashingTF(numFeatures=buckets, binary=True, inputCol="grams",
                        outputCol="features"),
              LogisticRegression(labelCol="blocked", regParam=1e-3, maxIter=50,
                                 probabilityCol="odds", rawPredictionCol="margin",
                                 predictionCol="guess")]
    # A fitted regression refers to its session, which cannot be sent to tasks once
    # anything was observed in it.  A model read back from storage does not.
    path = f"{ensure_checkpoint_dir(labelled.sparkSession).rstrip('/')}/urls-{uuid.uuid4().hex}"
    Pipeline(stages=stages).fit(_characters(sample)).save(path)
    return PipelineModel.load(path)


def judged_urls(pages: DataFrame, labelled: DataFrame | None = None,
                rules: Sequence[tuple[str, str]] = RULES,
                id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict, blocked) for every row.

    The longest matching rule decides; where none matches, the model does,
    ``blocked`` being its probability.  ``labelled`` (url, verdict) trains the
    model; without it, the URLs that the rules decide do.  If only one verdict
    is known, URLs without a rule are allowed.
    """
    known = with_host_and_path(
        pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"))
    ).withColumn("found", matching_rule(rules))
    if labelled is None:
        labelled = known.where("found is not null").select(
            "host", "path", "found.verdict")
    else:
        labelled = with_host_and_path(labelled.select("url", "verdict"))
    model = fit_url_model(labelled)
    if model is None:
        scored = known.withColumn("blocked", F.lit(None).cast("double"))
    else:
        scored = model.transform(_characters(known)).withColumn(
            "blocked", vector_to_array("odds")[1])
    learned = F.when(F.col("blocked") > 0.5, BLOCK).otherwise(ALLOW)
    return scored.select("id", "host", "path", F.col("found.rule").alias("rule"),
                         F.coalesce("found.verdict", learned).alias("verdict"), "blocked")


def page_verdicts(spark, sf_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL; the model that judges
    URLs without a rule learns from the labelled examples."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return judged_urls(pages, example_urls(spark)).withColumnRenamed("id", "page_id")
