"""Embedding-based film recommendations, not limited to films with shared cast or crew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.functions.literals import extract_record_values
from reelcare.functions.parsing import truncate_to_integer
from reelcare.models.training import feature_tokens
from reelcare.operators.joins import skew_join
from reelcare.operators.vectors import compute_latent_vectors, nearest_vectors
from reelcare.plans.films.credits import latest_per_film
from reelcare.plans.films.nested import genre_set, release_year, viewer_rating
from reelcare.sources.releases import Release
from reelcare.sources.tables import read_table
from reelcare.workspace import materialize, resolve_output_folder

# Weight of each feature group, independent of how many features a film has in that group.
_WEIGHTS = {"people": 1.5, "genres": 1.0, "period": 0.5, "rating": 0.5}


def film_embedding_neighbours(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    count: int = 5,
    dimensions: int = 24,
    min_recall: float = 0.9,
    block_size: int = 1024,
) -> DataFrame:
    """Embed each film id by cast, crew, genres, year and rating, and return its nearest neighbours.

    Embeddings are written to ``film_vectors``. The approximate search runs until its measured
    recall reaches ``min_recall``, and the recall is reported in ``film_vector_search``.
    ``shared_people`` is 0 for recommendations that name matching could not have found.
    """
    films_df = materialize(_film_features(spark, data_dir))
    vectors_df = compute_latent_vectors(
        materialize(_weighted_entries(films_df)), dimensions
    )
    with Release(spark, resolve_output_folder(spark, output_dir)) as release:
        result = nearest_vectors(
            release.add("film_vectors", vectors_df), count, min_recall, block_size
        )
        report_df = spark.sql(
            f"SELECT {result.recall}D AS recall, {result.orderings} AS orderings"
        )
        release.add("film_vector_search", report_df)
    metadata_df = films_df.selectExpr("film_key AS id", "title", "people")
    neighbour_metadata_df = metadata_df.toDF("other_id", "other_title", "other_people")
    neighbours_df = result.rows.join(metadata_df, "id")
    return skew_join(neighbours_df, neighbour_metadata_df, ["other_id"]).selectExpr(
        "id AS film_id",
        "title",
        "place",
        "other_id AS similar_film_id",
        "other_title AS similar_title",
        "cosine AS similarity",
        "size(array_intersect(people, other_people)) AS shared_people",
    )


def _film_features(spark: SparkSession, data_dir: str) -> DataFrame:
    def bucketize(prefix: str, value: Column, width: float) -> Column:
        """Assign two overlapping buckets, so that close values across a boundary share one."""
        bucket = truncate_to_integer(value / width)
        return feature_tokens(prefix, F.array(bucket, F.try_add(bucket, F.lit(1))))

    films_df = latest_per_film(
        read_table(spark, data_dir, "films_nested", spread=True),
        title=F.col("title"),
        genres=feature_tokens("genre", genre_set()),
        period=bucketize("period", release_year(), 10),
        rating=bucketize("rating", viewer_rating(), 1),
    )
    credits_df = latest_per_film(
        read_table(spark, data_dir, "film_credits", spread=True),
        actors=extract_record_values("cast_list", "name"),
        crew=extract_record_values("crew_list", "name"),
    )
    people = feature_tokens(
        "person", F.expr("flatten(array_compact(array(actors, crew)))")
    )
    return films_df.join(credits_df, "film_key", "left").select(
        *films_df.columns, people.alias("people")
    )


def _weighted_entries(films_df: DataFrame) -> DataFrame:
    """Return one weighted row per film and feature.

    Frequent features are downweighted so that they don't dominate every dimension.
    """
    stack_args = ", ".join(f"{group}, {weight}D" for group, weight in _WEIGHTS.items())
    entries_df = films_df.selectExpr(
        "film_key AS id", f"stack({len(_WEIGHTS)}, {stack_args}) AS (features, weight)"
    ).selectExpr(
        "id", "explode(features) AS feature", "weight / sqrt(size(features)) AS weight"
    )
    return skew_join(
        entries_df, entries_df.groupBy("feature").count(), ["feature"]
    ).selectExpr(
        "id", "xxhash64(feature) AS feature", "weight / pow(count, 0.25) AS weight"
    )
