"""Cluster films into shelves by genre similarity."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.models.training import build_feature_hashing_stages
from reelcare.operators.joins import skew_join
from reelcare.operators.mapping import compute_once
from reelcare.operators.ordering import with_row_index
from reelcare.plans.films.nested import genre_set
from reelcare.sources.tables import read_table, replace_table
from reelcare.workspace import materialize, resolve_output_folder


def film_genre_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, shelves: int = 12
) -> DataFrame:
    """Cluster films by genre and return each film's cluster and squared distance to its centroid.

    K-means runs on distinct genre combinations weighted by film count, as there are far fewer
    combinations than films. The ``shelf_centres`` table stores the fraction of each cluster's films
    in each genre.
    """
    parsed_df = compute_once(
        read_table(spark, data_dir, "films_nested", spread=True), mix=genre_set()
    )
    films_df = materialize(parsed_df.filter("size(mix) > 0").select("row_no", "mix"))
    genre_sets_df = materialize(
        _cluster(materialize(films_df.groupBy("mix").count()), shelves)
    )
    exploded_df = genre_sets_df.selectExpr("*", "explode(mix) AS genre")
    cluster_sizes_df = genre_sets_df.groupBy("cluster_id").agg(
        F.expr("sum(count) AS shelf_size")
    )
    shares_df = (
        exploded_df.groupBy("cluster_id", "genre")
        .agg(F.expr("sum(count) AS film_count"))
        .join(cluster_sizes_df, "cluster_id")
        .selectExpr("cluster_id", "genre", "film_count / shelf_size AS share")
    )
    centroids_df = replace_table(
        shares_df, resolve_output_folder(spark, output_dir), "shelf_centres"
    )
    norms_df = centroids_df.groupBy("cluster_id").agg(
        F.expr("sum(share * share) AS norm")
    )
    distances_df = (
        exploded_df.join(
            centroids_df.join(norms_df, "cluster_id"), ["cluster_id", "genre"]
        )
        .groupBy("mix", "cluster_id", "norm")
        .agg(F.expr("greatest(norm + sum(1 - 2 * share), 0) AS squared_distance"))
    )
    return skew_join(films_df, distances_df, ["mix"]).select(
        "row_no", "cluster_id", "squared_distance"
    )


def _cluster(genre_sets_df: DataFrame, shelves: int) -> DataFrame:
    if genre_sets_df.count() <= shelves:
        indexed_df = with_row_index(genre_sets_df, ["mix"])
        return indexed_df.selectExpr("mix", "count", "int(row_pos) AS cluster_id")
    kmeans = KMeans(
        k=shelves, weightCol="count", predictionCol="cluster_id", maxIter=10, seed=1
    )
    model = Pipeline(stages=[*build_feature_hashing_stages("mix"), kmeans]).fit(
        genre_sets_df
    )
    return model.transform(genre_sets_df).drop("buckets", "features")
