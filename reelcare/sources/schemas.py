"""Declared schemas of all input tables.

IDs and codes are strings, because their leading zeros and dots are significant.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from reelcare.functions.sql import quoted

SCHEMAS: dict[str, dict[str, str]] = {
    "films_flat": {
        "row_no": "bigint",
        "movie_title": "string",
        "director_name": "string",
        "actor_1_name": "string",
        "actor_2_name": "string",
        "actor_3_name": "string",
        "genres": "string",
        "country": "string",
        "title_year": "double",
        "duration": "double",
        "rating": "double",
    },
    "films_nested": {
        "row_no": "bigint",
        "film_id": "string",
        "title": "string",
        "original_language": "string",
        "release_date": "string",
        "runtime": "double",
        "genres": "string",
        "production_countries": "string",
        "overview": "string",
        "vote_average": "double",
        "vote_count": "int",
    },
    "film_credits": {
        "row_no": "bigint",
        "film_id": "string",
        "cast_list": "string",
        "crew_list": "string",
    },
    "film_pages": {
        "page_id": "bigint",
        "url": "string",
        "list_year": "int",
        "html": "string",
    },
    "film_lookups": {
        "search_title": "string",
        "hit_rank": "int",
        "movie_id": "bigint",
        "body": "string",
    },
    "claims": {
        "claim_id": "bigint",
        "line_no": "int",
        "feed": "string",
        "patient_id": "string",
        "person_id": "bigint",
        "plan_id": "string",
        "service_date": "date",
        "code": "string",
        "loaded_at": "timestamp_ntz",
    },
    "patient_ref": {
        "patient_id": "string",
        "age": "int",
        "gender": "string",
        "frequent_plan_y0": "string",
        "frequent_plan_y1": "string",
        "frequent_plan_y2": "string",
        "recent_plan_y0": "string",
        "recent_plan_y1": "string",
        "recent_plan_y2": "string",
    },
    "patient_bmi": {"patient_id": "string", "bmi_band": "string"},
    "formulary": {
        "plan_id": "string",
        "brand": "string",
        "snapshot_month": "date",
        "coverage_status": "string",
        "lives": "bigint",
    },
    "code_lists": {
        "code": "string",
        "list_name": "string",
        "brand": "string",
        "is_branded": "string",
        "drug_class": "string",
        "patient_type": "string",
        "description": "string",
        "code_group": "string",
    },
    "payer_plans": {
        "plan_id": "string",
        "plan_source": "string",
        "payment_method": "string",
        "plan_name": "string",
        "org_name": "string",
        "relationship": "string",
    },
    "opt_in_sheet": {"plan_name": "string", "relation": "string", "opt_in": "string"},
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def to_ddl(schema: Mapping[str, str]) -> str:
    """Format a schema as a DDL string for Spark's readers."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())


def match_columns(
    source: str, available: Sequence[str], required: Iterable[str]
) -> dict[str, str]:
    """Map each required column to its name in the source.

    Case and spaces may differ, as manually edited spreadsheets use ``Plan name`` for ``plan_name``.
    """
    source_names = {name.lower().replace(" ", "_"): name for name in available}
    source_names.update((name, name) for name in available)
    column_map = {name: source_names.get(name) for name in required}
    missing = [name for name, source_name in column_map.items() if source_name is None]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks the columns {', '.join(missing)}; it has {', '.join(available)}"
        )
    return column_map
