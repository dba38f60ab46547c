"""Content-based recommendations from the catalog's genres, actors, director, year and rating."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelcare.functions.text import split_tokens
from reelcare.operators.joins import skew_join
from reelcare.operators.neighbours import score_desc, nearest_neighbours
from reelcare.operators.ranking import top_per_group
from reelcare.plans.films.catalog import build_final_rows
from reelcare.plans.films.nested import viewer_rating
from reelcare.plans.films.rules import (
    ACTOR_COLUMNS,
    DEFAULT_RULES,
    PLACEHOLDERS,
    CatalogRules,
)
from reelcare.sources import files
from reelcare.sources.releases import Published, Release
from reelcare.sources.tables import read_table, replace_table
from reelcare.workspace import materialize, resolve_output_folder, shuffle_partitions

logger = logging.getLogger(__name__)

# Films of one kind are equally like any film with which they share no person.
_GENRE_GROUP_KEY = ("genres", "size")
# Films of one profile also get equal scores from it.
_PROFILE_KEY = (*_GENRE_GROUP_KEY, "title_year", "rating")
# Scores this close may tie once they are rounded.
_SCORE_TOLERANCE = 1e-8
_MAX_LOGGED_TITLES = 20


@dataclass(frozen=True)
class Weights:
    """How much shared features, a near year and a near rating add to a score."""

    features: float = 1.0
    year: float = 0.1
    rating: float = 0.1


DEFAULT_WEIGHTS = Weights()


def film_features() -> Column:
    """A catalog row's actors, director and genre words as one sorted set, people first.

    Each is tagged with its kind, so that a director never matches an actor of the same name.
    """
    kinds = {
        "actor:": F.array(*ACTOR_COLUMNS),
        "director:": F.array("director_name"),
        "genre:": split_tokens("genres"),
    }
    placeholders = F.lit(list(PLACEHOLDERS))

    def tagged(tag: str) -> Column:
        known = F.array_except(kinds[tag], placeholders)
        return F.transform(known, lambda value: F.concat(F.lit(tag), value))

    return F.sort_array(F.concat(*map(tagged, kinds)))


def rated_films(catalog: DataFrame, metadata: DataFrame) -> DataFrame:
    """Each catalog film's features, year, and the best rating of a nested film with its title."""
    ratings = metadata.groupBy(F.lower("title").alias("movie_title")).agg(
        F.max(viewer_rating()).alias("rating")
    )
    films = catalog.select(
        "movie_title", "title_year", film_features().alias("features")
    )
    return films.join(ratings, "movie_title", "left")


def film_items(catalog: DataFrame) -> DataFrame:
    """Catalog rows as the items of ``nearest_neighbours``, whose anchors are their people."""
    return catalog.withColumn("features", film_features()).selectExpr(
        "movie_title AS id",
        "title_year AS year",
        "features",
        "size(filter(features, feature -> NOT startswith(feature, 'genre:'))) AS anchors",
    )


def build_neighbour_lists(items: DataFrame, count: int) -> DataFrame:
    """For stored ``film_items``, each one's nearest among those that share a person with it."""
    columns = ("movie_title", "place", "similar_title", "shared", "score")
    return nearest_neighbours(items, count).toDF(*columns)


def missing_titles(films: DataFrame, requested: DataFrame) -> DataFrame:
    """Each requested ``movie_title`` that the catalog lacks."""
    return (
        requested.select("movie_title")
        .distinct()
        .join(films, "movie_title", "left_anti")
    )


def recommend(
    films: DataFrame,
    requested: DataFrame,
    count: int = 10,
    weights: Weights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """For each requested ``movie_title``, the ``count`` best ``rated_films`` that share a feature.

    The score is the cosine of the two feature sets, plus a little for a near year and rating.
    Films that share a person are found by a join. A join on genres would pair nearly all films, so
    those are searched among profiles instead, whose number does not follow the catalog's size.
    """
    if weights.features < 0:
        raise ValueError("the weight of shared features must not be negative")
    films = films.selectExpr(
        "*",
        "filter(features, feature -> startswith(feature, 'genre:')) AS genres",
        "size(features) AS size",
    )
    seeds = materialize(
        films.join(requested.select("movie_title").distinct(), "movie_title")
    )

    def by_person(rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "person", F.explode(F.array_except("features", "genres"))
        )

    colleagues = skew_join(
        by_person(films), _add_seed_prefix(by_person(seeds), "person"), ["person"]
    )
    score = _score("size(array_intersect(features, seed_features))", weights)
    # A pair that is found both ways has the lower score by its genres alone.
    scored = (
        colleagues.select("seed_movie_title", "movie_title", score)
        .union(_top_films_by_genre(films, seeds, count + 1, weights))
        .filter("movie_title <> seed_movie_title")
        .groupBy(F.col("seed_movie_title").alias("seed_title"), "movie_title")
        .agg(F.expr("max(score) AS score"))
    )
    best = top_per_group(scored, ["seed_title"], [score_desc(), "movie_title"], count)
    return best.select("seed_title", "place", "movie_title", "score")


def similar_films(
    spark: SparkSession,
    data_dir: str,
    titles: DataFrame | Sequence[str] | None = None,
    count: int = 10,
    weights: Weights = DEFAULT_WEIGHTS,
    catalog_path: str | None = None,
    rules: CatalogRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Recommend the films most like each requested title; by default, each year's first title.

    A large request is best given as a frame with the column ``movie_title``. ``output_dir`` gets
    ``recommendations`` and ``missing_titles`` together; a few of the latter are also logged.
    ``catalog_path`` names a published ``<folder>/catalog_snapshot`` to use instead of the sources.
    """
    if catalog_path:
        folder, _, name = files.qualify_path(spark, catalog_path).rpartition("/")
        catalog = Published(spark, folder).read(name)
    else:
        catalog = build_final_rows(spark, data_dir, rules).rows
    films = materialize(
        rated_films(catalog, read_table(spark, data_dir, "films_nested"))
    )
    if titles is None:
        titles = films.groupBy("title_year").agg(
            F.expr("min(movie_title) AS movie_title")
        )
        missing = titles.select("movie_title").filter("false")
    else:
        if not isinstance(titles, DataFrame):
            titles = spark.createDataFrame(list(zip(titles)), "movie_title string")
        missing = materialize(missing_titles(films, titles))
        for (title,) in missing.take(_MAX_LOGGED_TITLES):
            logger.warning("not in the catalog: %r", title)
    found = recommend(films, titles, count, weights)
    if not output_dir:
        return found
    with Release(spark, output_dir) as release:
        release.add("missing_titles", missing)
        return release.add("recommendations", found)


def similar_films_all(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    count: int = 5,
    rules: CatalogRules = DEFAULT_RULES,
) -> DataFrame:
    """Store the nearest films of every catalog title, among those that share a person with it.

    The table ``film_neighbours`` is sorted by title, so a lookup reads a single row group.
    """
    items = materialize(film_items(build_final_rows(spark, data_dir, rules).rows))
    nearest = build_neighbour_lists(items, count)
    folder = resolve_output_folder(spark, output_dir)
    return replace_table(
        nearest.orderBy("movie_title", "place"), folder, "film_neighbours"
    )


def _add_seed_prefix(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.toDF(
        *(name if name in keys else f"seed_{name}" for name in rows.columns)
    )


def _feature_similarity(shared: str, weights: Weights) -> Column:
    return weights.features * F.expr(
        f"try_divide({shared}, sqrt(double(size) * seed_size))"
    )


def _score(shared: str, weights: Weights) -> Column:
    def nearness(name: str) -> Column:
        return F.expr(f"coalesce(1 / (1 + abs(double({name}) - seed_{name})), 0)")

    near = weights.year * nearness("title_year") + weights.rating * nearness("rating")
    return (_feature_similarity(shared, weights) + near).alias("score")


def _top_films_by_genre(
    films: DataFrame, seeds: DataFrame, count: int, weights: Weights
) -> DataFrame:
    """Each seed's ``count`` best films if only genres were shared. People can only add to that.

    The films of the seed's own year give a floor, which spares most others the sort or the join.
    """
    # Pairs are sorted by this key, which is fastest if it is short and varied.
    seeds = seeds.withColumn(
        "profile", F.unhex(F.md5(F.to_json(F.struct(*_PROFILE_KEY))))
    )
    profiles = _add_seed_prefix(
        seeds.select("profile", *_PROFILE_KEY).distinct(), "profile"
    )
    kinds = _prune_genre_group_pairs(films, seeds, count, weights)
    visits = materialize(skew_join(profiles, kinds, ["seed_genres", "seed_size"]))
    visits = visits.repartition(shuffle_partitions(films.sparkSession), "profile")
    leaders = films.select("movie_title", *_PROFILE_KEY)
    leaders = top_per_group(leaders, _PROFILE_KEY, ["movie_title"], count)

    def best_of(pairs: DataFrame, floor: str = "NULL") -> DataFrame:
        scored = pairs.withColumn("score", _score("shared", weights))
        scored = scored.filter(f"(score < {floor}) IS NOT TRUE")
        scored = scored.select("profile", "movie_title", "score")
        return top_per_group(scored, ["profile"], [score_desc(), "movie_title"], count)

    in_own_year = visits.withColumn("title_year", F.col("seed_title_year"))
    floors = best_of(skew_join(in_own_year, leaders, [*_GENRE_GROUP_KEY, "title_year"]))
    floors = floors.filter(f"place = {count}").selectExpr(
        "profile", f"score - {_SCORE_TOLERANCE} AS floor"
    )
    reach = (
        _feature_similarity("shared", weights)
        + max(weights.year, 0)
        + max(weights.rating, 0)
    )
    hopeful = visits.join(floors, "profile", "left")
    hopeful = hopeful.filter(F.isnull("floor") | (reach >= F.col("floor")))
    best = best_of(skew_join(hopeful, leaders, _GENRE_GROUP_KEY), "floor")
    titles = seeds.selectExpr("profile", "movie_title AS seed_movie_title")
    return skew_join(titles, best, ["profile"]).select(
        "seed_movie_title", "movie_title", "score"
    )


def _prune_genre_group_pairs(
    films: DataFrame, seeds: DataFrame, count: int, weights: Weights
) -> DataFrame:
    """Pairs of kinds, without those that no year or rating could lift among the ``count`` best."""
    kinds = (
        films.groupBy(*_GENRE_GROUP_KEY)
        .count()
        .selectExpr("*", "explode(genres) AS genre")
    )
    wanted = (
        seeds.select(*_GENRE_GROUP_KEY)
        .distinct()
        .selectExpr("*", "explode(genres) AS genre")
    )
    # A pair is kept only at its first shared genre, so pairs are counted without a shuffle.
    pairs = (
        skew_join(kinds, _add_seed_prefix(wanted, "genre"), ["genre"])
        .withColumn("shared", F.array_intersect("genres", "seed_genres"))
        .filter("genre = get(shared, 0)")
        .withColumn("shared", F.size("shared"))
        .withColumn("likeness", _feature_similarity("shared", weights))
    )
    margin = abs(weights.year) + abs(weights.rating) + _SCORE_TOLERANCE
    rivals = Window.partitionBy("seed_genres", "seed_size")
    enough = F.sum("count").over(rivals.orderBy(F.desc("likeness"))) >= count
    return (
        pairs.withColumn("floor", F.when(enough, F.col("likeness") - margin))
        .withColumn("floor", F.max("floor").over(rivals))
        .filter("floor IS NULL OR likeness >= floor")
        .select("seed_genres", "seed_size", *_GENRE_GROUP_KEY, "shared")
    )
