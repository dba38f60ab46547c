"""Genre trends by release year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcare.plans.films.credits import latest_per_film
from reelcare.plans.films.nested import genre_set, release_year, viewer_rating
from reelcare.sources.tables import read_table


def genre_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's film count, share of films and vote-weighted rating per release year."""
    films_df = latest_per_film(
        read_table(spark, data_dir, "films_nested", spread=True),
        release_year=release_year(),
        genres=genre_set(),
        rating=viewer_rating(),
        votes=F.col("vote_count"),
    )
    # Also count every film under a null genre to get the yearly total in the same pass.
    counts_df = (
        films_df.filter("release_year IS NOT NULL")
        .selectExpr(
            "*", "explode(concat(ifnull(genres, array()), array(NULL))) AS genre"
        )
        .groupBy("release_year", "genre")
        .agg(
            F.expr("count(*) AS film_count"),
            F.expr(
                "sum(rating * votes) / sum(nvl2(rating, votes, NULL)) AS weighted_rating"
            ),
        )
    )
    year_total = F.max("film_count").over(Window.partitionBy("release_year"))
    prev_year_window = (
        Window.partitionBy("genre").orderBy("release_year").rangeBetween(-1, -1)
    )
    prev_year_count = F.ifnull(F.sum("film_count").over(prev_year_window), F.lit(0))
    return counts_df.select(
        "release_year",
        "genre",
        "film_count",
        (F.col("film_count") / year_total).alias("year_share"),
        "weighted_rating",
        (F.col("film_count") - prev_year_count).alias("count_change"),
    ).filter("genre IS NOT NULL")
