"""Rating model: predict a title's average rating from its catalogue
attributes (family, start year, runtime, adult flag, genres, number of
credits and of alternative titles) and score the titles without a rating.

Feature preparation, training and scoring are Spark ML stages, so every step
runs distributed; only the genre vocabulary (distinct genres) and the
fitted trees reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import (CountVectorizer, Imputer, OneHotEncoder,
                                StringIndexer, VectorAssembler)
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.steps import written
from marquee.plans import reports

NUMERIC = ["startYear", "runtimeMinutes", "nb_credits", "nb_akas"]


def features(curated: DataFrame, principals: DataFrame,
             akas: DataFrame) -> DataFrame:
    credits = principals.groupBy(F.col("movie_id").alias("id")).agg(
        F.count(F.lit(1)).alias("nb_credits"))
    alt = akas.groupBy(F.col("movie_id").alias("id")).agg(
        F.count(F.lit(1)).alias("nb_akas"))
    genres = F.coalesce(F.filter("genres", lambda g: g.isNotNull() & (g != "")),
                        F.array().cast("array<string>"))
    return (curated.select("id", "meta_type", "startYear", "runtimeMinutes",
                           F.coalesce(F.col("isAdult").cast("double"),
                                      F.lit(0.0)).alias("adult"),
                           genres.alias("genre_list"))
                   .join(credits, "id", "left").join(alt, "id", "left")
                   .select("id", "meta_type", "adult", "genre_list",
                           *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                             if c in ("nb_credits", "nb_akas")
                             else F.col(c).cast("double").alias(c) for c in NUMERIC]))


def pipeline(nb_genres: int, seed: int = 7) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="meta_type", outputCol="family_ix",
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["family_ix"], outputCols=["family_vec"]),
        CountVectorizer(inputCol="genre_list", outputCol="genre_vec",
                        binary=True, minDF=1.0, vocabSize=max(1, nb_genres)),
        Imputer(inputCols=NUMERIC, outputCols=[f"{c}_f" for c in NUMERIC],
                strategy="median"),
        VectorAssembler(inputCols=["family_vec", "genre_vec", "adult"]
                        + [f"{c}_f" for c in NUMERIC], outputCol="features"),
        GBTRegressor(labelCol="averageRating", featuresCol="features",
                     maxIter=30, maxDepth=4, seed=seed),
    ])


def labelled(spark: SparkSession, source_dir: str):
    curated = reports.curated_of(spark, source_dir)
    feats = features(curated, reports.principals_of(spark, source_dir),
                     reports.akas_of(spark, source_dir))
    ratings = reports.ratings_of(spark, source_dir).select(
        "id", F.col("averageRating").cast("double").alias("averageRating"))
    # every fitting stage reads the features again
    rows = written(feats.join(ratings, "id", "left"), "title-features")
    return (rows.where(F.col("averageRating").isNotNull()),
            rows.where(F.col("averageRating").isNull()))


def train(rated: DataFrame, seed: int = 7) -> PipelineModel:
    genres = rated.select(F.explode("genre_list")).distinct().count()
    return pipeline(genres, seed).fit(rated)


def held_out_rmse(rated: DataFrame, seed: int = 7) -> tuple[float, float]:
    """RMSE of the model and of the training mean on a held-out fifth."""
    train_part, test_part = rated.randomSplit([0.8, 0.2], seed=seed)
    model = train(train_part, seed)
    scored = model.transform(test_part)
    ev = RegressionEvaluator(labelCol="averageRating",
                             predictionCol="prediction", metricName="rmse")
    mean = train_part.agg(F.avg("averageRating")).first()[0]
    baseline = test_part.select(
        F.sqrt(F.avg((F.col("averageRating") - F.lit(mean)) ** 2))).first()[0]
    return ev.evaluate(scored), baseline


def predict_average_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train on every rated current title and predict the average rating of
    each current title without one (clipped to the 1-10 scale)."""
    rated, unrated = labelled(spark, source_dir)
    model = train(rated)
    scored = model.transform(unrated)
    clipped = F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(10.0))
    return scored.select("id", "meta_type", clipped.alias("predicted_rating"))
