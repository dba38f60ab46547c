"""Backfill the published catalog with older films and incrementally update its neighbour lists."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcare.operators.joins import skew_join
from reelcare.operators.stacking import union_by_name
from reelcare.plans.films.catalog import SNAPSHOT, CatalogBuild
from reelcare.plans.films.recommend import film_items, build_neighbour_lists
from reelcare.plans.films.rules import DEFAULT_RULES, CatalogRules
from reelcare.sources.releases import Published, Release
from reelcare.workspace import (
    materialize,
    materialize_all,
    resolve_output_folder,
    run_together,
)

NEIGHBOURS = "catalog_neighbours"
CHANGES = "catalog_neighbour_changes"
_NEIGHBOUR_COUNT = 5
_LIST_ORDER = ("movie_title", "place")


def film_catalog_extension(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    earliest_year: int = 1916,
    rules: CatalogRules = DEFAULT_RULES,
) -> DataFrame:
    """Backfill the published catalog to ``earliest_year`` and return the changed recommendations.

    The catalog, ``catalog_neighbours`` and ``catalog_neighbour_changes`` are published together. If
    the catalog or its neighbour lists are missing, they are first built using ``rules``. An older
    film may add a title or replace a remake with the same title. The job is idempotent: a rerun
    changes nothing and returns the same rows.
    """
    folder = resolve_output_folder(spark, output_dir)
    published = _ensure_neighbours_published(spark, data_dir, folder, rules)
    # Years in the flat file are floats, so the exclusive bound must be the next smaller float.
    extended_rules = replace(rules, after_year=math.nextafter(earliest_year, -math.inf))
    build = CatalogBuild(spark, data_dir, folder, extended_rules)
    if published.origin(SNAPSHOT) == published.origin(CHANGES) == build.origin:
        return published.read(CHANGES)

    with Release(spark, folder, build.origin) as release:
        catalogs = published.read(SNAPSHOT), build.add_to(release)
        neighbours, changes = update_neighbour_lists(
            published.read(NEIGHBOURS), *catalogs, _NEIGHBOUR_COUNT
        )
        changes, _ = run_together(
            spark,
            lambda: release.add(CHANGES, changes),
            lambda: release.add(NEIGHBOURS, neighbours.orderBy(*_LIST_ORDER)),
        )
    return changes


def update_neighbour_lists(
    neighbours: DataFrame, old_catalog: DataFrame, new_catalog: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Return the updated neighbour lists and their changes (see ``diff_neighbour_lists``).

    A list can change only if its film shares a person with the old or new row of a changed film.
    Only those lists are recomputed, using films that share a person with an affected film as
    candidates.
    """
    old, new = materialize_all(film_items(old_catalog), film_items(new_catalog))
    changed = (
        union_by_name([old, new])
        .groupBy(*old.columns)
        .count()
        .filter("count = 1")
        .drop("count")
    )
    affected = materialize(
        union_by_name([changed, _filter_by_shared_people(new, changed)])
    )
    titles = affected.selectExpr("id AS movie_title").distinct()
    candidate_lists = build_neighbour_lists(
        materialize(_filter_by_shared_people(new, affected)), count
    )
    recomputed = materialize(candidate_lists.join(titles, "movie_title", "left_semi"))
    stale, unaffected = (
        neighbours.join(titles, "movie_title", how)
        for how in ("left_semi", "left_anti")
    )
    return union_by_name([unaffected, recomputed]), diff_neighbour_lists(
        stale, recomputed
    )


def diff_neighbour_lists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return an 'insert', 'delete' or 'update' row for each title and rank that changed."""

    def prefix_columns(neighbours: DataFrame, prefix: str) -> DataFrame:
        return neighbours.selectExpr(
            *_LIST_ORDER, f"similar_title {prefix}_title", f"score {prefix}_score"
        )

    change_kind = """CASE WHEN old_title IS NULL THEN 'insert' WHEN new_title IS NULL THEN 'delete'
        WHEN old_title <> new_title OR rint(old_score * 1e9) <> rint(new_score * 1e9) THEN 'update'
    END AS change_kind"""
    return (
        prefix_columns(old, "old")
        .join(prefix_columns(new, "new"), list(_LIST_ORDER), "full")
        .selectExpr(
            *_LIST_ORDER,
            change_kind,
            "old_title",
            "new_title",
            "old_score",
            "new_score",
        )
        .filter("change_kind IS NOT NULL")
    )


def _filter_by_shared_people(items: DataFrame, reference_items: DataFrame) -> DataFrame:
    """Return the items that share a person with any of ``reference_items``."""
    person = F.expr("explode(slice(features, 1, anchors)) AS person")
    people = reference_items.select(person).distinct()
    matches = skew_join(items.select("id", person), people, ["person"], "left_semi")
    return items.join(matches, "id", "left_semi")


def _ensure_neighbours_published(
    spark: SparkSession, data_dir: str, folder: str, rules: CatalogRules
) -> Published:
    """Publish a catalog and matching neighbour lists if needed, and return the folder's tables."""
    published = Published(spark, folder)
    fingerprint = published.origin(SNAPSHOT)
    if fingerprint and fingerprint == published.origin(NEIGHBOURS):
        return published
    build = CatalogBuild(spark, data_dir, folder, rules)
    with Release(spark, folder, fingerprint or build.origin) as release:
        catalog = published.read(SNAPSHOT) if fingerprint else build.add_to(release)
        neighbours = build_neighbour_lists(
            materialize(film_items(catalog)), _NEIGHBOUR_COUNT
        )
        release.add(NEIGHBOURS, neighbours.orderBy(*_LIST_ORDER))
    return Published(spark, folder)
