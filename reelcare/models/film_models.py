"""Predict missing film ratings and genres. Recent films are held out to simulate new releases."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.functions.names import edit_names
from reelcare.functions.parsing import parse_numeric_id, truncate_to_integer
from reelcare.models.training import ModelRun, data_split, feature_token, feature_tokens
from reelcare.operators.joins import skew_join
from reelcare.plans.films.credits import latest_per_film
from reelcare.plans.films.nested import (
    director_names,
    genre_set,
    release_year,
    viewer_rating,
)
from reelcare.plans.films.rules import DEFAULT_RULES
from reelcare.sources.tables import read_table

FIRST_TEST_YEAR = 2014
_MAX_RATING = 10.0


def film_rating_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_test_year: int = FIRST_TEST_YEAR,
) -> DataFrame:
    """Predict each film's average rating from its content features using ridge regression.

    The report compares test RMSE with a baseline that always predicts the training mean.
    """
    features = F.concat(
        feature_tokens("genre", genre_set()),
        feature_tokens("director", "directors"),
        feature_token("language", "original_language"),
        feature_token("length", truncate_to_integer(F.col("runtime") / 10)),
        feature_token("decade", truncate_to_integer(release_year() / 10)),
    )
    examples_df = _load_films_with_directors(spark, data_dir).select(
        "row_no",
        data_split(viewer_rating().isNotNull(), release_year() >= first_test_year),
        viewer_rating().alias("rating"),
        features.alias("tokens"),
    )
    with ModelRun("film_rating", examples_df, output_dir) as run:
        ridge = LinearRegression(
            regParam=run.penalty(3),
            standardization=False,
            solver="l-bfgs",
            maxIter=20,
            tol=1e-3,
        )
        labelled_df = run.training.withColumn("label", _clip_rating("rating"))
        scored_df = run.score(labelled_df, [ridge], f"{_MAX_RATING / 2}D AS prediction")
        predicted_rating = _clip_rating("prediction").alias("predicted_rating")
        predictions_df = run.store(
            scored_df.select("row_no", "data_split", "rating", predicted_rating)
        )

        def compute_rmse(prediction: Column) -> Column:
            return F.sqrt(F.avg((F.col("rating") - prediction) ** 2))

        mean_rating = run.training.agg(F.avg("rating")).scalar()
        run.report(
            predictions_df.withColumn("mean", mean_rating),
            rmse=compute_rmse(F.col("predicted_rating")),
            baseline_rmse=compute_rmse(F.col("mean")),
        )
    return predictions_df


def film_genre_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_test_year: int = FIRST_TEST_YEAR,
) -> DataFrame:
    """Predict a genre for each film from its title, overview and directors using naive Bayes.

    Each training film contributes one example per genre. The report compares the hit rate (the
    fraction of test films whose prediction is one of their genres) with a majority-class baseline.
    """
    text = F.lower(F.concat_ws(" ", "title", "overview"))
    features = F.concat(
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0),
        feature_tokens("director", "directors"),
        feature_token("has_overview", F.isnotnull("overview")),
    )
    examples_df = (
        _load_films_with_directors(spark, data_dir)
        .withColumn("known", edit_names(genre_set(), DEFAULT_RULES.dropped_genres))
        .select(
            "row_no",
            "known",
            data_split(F.size("known") > 0, release_year() >= first_test_year),
            features.alias("tokens"),
        )
    )
    with ModelRun("film_genre", examples_df, output_dir) as run:
        scored_df, majority_class = run.classify(
            F.explode("known"), NaiveBayes(), "NULL"
        )
        predictions_df = run.store(
            scored_df.selectExpr(
                "row_no", "data_split", "predicted AS predicted_genre", "known"
            )
        )

        def compute_hit_rate(prediction: Column) -> Column:
            return F.avg(F.array_contains("known", prediction).cast("int"))

        run.report(
            predictions_df,
            hit_rate=compute_hit_rate(F.col("predicted_genre")),
            baseline_hit_rate=compute_hit_rate(F.lit(majority_class).cast("string")),
        )
    return predictions_df.drop("known")


def _load_films_with_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    films_df = read_table(spark, data_dir, "films_nested", spread=True)
    credits_df = read_table(spark, data_dir, "film_credits", spread=True)
    directors_df = latest_per_film(credits_df, directors=director_names())
    keyed_df = films_df.withColumn("film_key", parse_numeric_id("film_id"))
    return skew_join(keyed_df, directors_df, ["film_key"], "left")


def _clip_rating(rating_col: str) -> Column:
    return F.least(F.greatest(rating_col, F.lit(0.0)), F.lit(_MAX_RATING))
