"""Graph analysis of films and people: series, PageRank, degrees of separation and cast overlap."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.operators.graph import (
    MembershipIndex,
    connected_components,
    hub_distances,
    page_rank,
)
from reelcare.operators.joins import skew_join
from reelcare.operators.overlap import jaccard_pairs
from reelcare.plans.films.credits import cast_members
from reelcare.plans.films.rules import ACTOR_COLUMNS, PEOPLE_COLUMNS
from reelcare.sources.tables import read_table
from reelcare.workspace import materialize


def film_series_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the flat file's films into series: connected components linked by two shared people.

    This lets recommendations avoid being dominated by sequels. The series ID is the lowest row
    number in the component.
    """
    films = read_table(spark, data_dir, "films_flat", ["row_no", *PEOPLE_COLUMNS])
    edges = _name_pairs(films, PEOPLE_COLUMNS).selectExpr(
        "row_no AS node",
        "if(is_pair, struct(least(a, b), greatest(a, b)), NULL) AS hub",
    )
    components = materialize(
        connected_components(edges).select("node", "component").distinct()
    )
    series = components.groupBy("component").agg(
        F.expr("min(node) AS series_id"), F.expr("count(*) AS series_size")
    )
    return skew_join(components, series, ["component"]).selectExpr(
        "node AS row_no", "series_id", "series_size"
    )


def actor_influence(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Compute each actor's PageRank in the flat file's co-star graph, accurate to within 1%."""
    films = read_table(spark, data_dir, "films_flat", ACTOR_COLUMNS)
    ranks = page_rank(_name_pairs(films, ACTOR_COLUMNS).filter("is_pair"), damping)
    return ranks.toDF("actor_name", "costar_count", "influence")


def actor_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's degrees of separation from the most credited actor via shared films."""
    casts = materialize(cast_members(spark, data_dir).toDF("hub", "node"))
    actors = casts.groupBy("node").agg(F.expr("count(*) AS film_count"))
    source = actors.orderBy(F.desc("film_count"), "node").limit(1)
    return actors.join(
        hub_distances(MembershipIndex(casts), source), "node", "left"
    ).selectExpr("node AS actor_name", "film_count", "distance AS separation")


def approx_similar_casts(
    spark: SparkSession, data_dir: str, min_jaccard: float = 0.5, min_names: int = 3
) -> DataFrame:
    """Find film pairs whose full casts have high Jaccard similarity, as recommendation candidates.

    Candidate generation uses lossless filters rather than hashing, so there are no false negatives.
    """
    casts = materialize(cast_members(spark, data_dir).toDF("id", "member"))
    pairs = jaccard_pairs(casts, min_jaccard, min_names)
    return pairs.toDF("film_a", "film_b", "shared_names", "jaccard")


def _name_pairs(films: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Explode name columns into ``(a, b)`` pairs; ``is_pair`` flags distinct, non-empty names."""
    pairs = ", ".join(
        f"struct({a} AS a, {b} AS b)" for a, b in combinations(columns, 2)
    )
    return films.selectExpr("*", f"inline(array({pairs}))").selectExpr(
        "*", "a <> '' AND b <> '' AND a <> b AS is_pair"
    )
