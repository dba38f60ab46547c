"""Column definitions and inclusion rules for the film catalog."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

ACTOR_COLUMNS = ("actor_1_name", "actor_2_name", "actor_3_name")
PEOPLE_COLUMNS = ("director_name", *ACTOR_COLUMNS)
TEXT_COLUMNS = ("movie_title", *PEOPLE_COLUMNS, "genres")
CATALOG_COLUMNS = (*TEXT_COLUMNS, "title_year")

# Placeholders: UNKNOWN for an empty field in the flat file, ABSENT for a missing person or genre.
UNKNOWN = "unknown"
ABSENT = " "
PLACEHOLDERS = ("", ABSENT, UNKNOWN)


@dataclass(frozen=True)
class CatalogRules:
    """Filter thresholds and normalization settings for the catalog jobs.

    :ivar after_year: include only films released after this year, from both film files.
    :ivar flat_countries: countries to include from the flat file.
    :ivar flat_min_minutes: minimum runtime for films in the flat file.
    :ivar language: original language to include from the nested file.
    :ivar production_country: country that a nested film must list exactly once.
    :ivar country_label: label emitted for each occurrence of that country in a nested film's list.
    :ivar no_country_label: label for a nested film that does not list that country.
    :ivar nested_min_minutes: minimum runtime for films in the nested file.
    :ivar dropped_genres: labels to drop because they describe a format rather than a genre.
    :ivar genre_renames: mapping from nested genre names to their flat file equivalents.
    :ivar nested_lowercase: columns to lowercase in nested rows.
    :ivar strict: fail on unparseable lists and IDs instead of only reporting them.
    :ivar table_positions: positions of a page's quarterly tables, keyed by list year.
    :ivar title_years: title year overrides, keyed by list year.
    :ivar title_header: header of the title column in the quarterly tables.
    :ivar credit_header: header of the credits column in the quarterly tables.
    """

    after_year: float = 1970
    flat_countries: Sequence[str] = ("USA", "UK")
    flat_min_minutes: float = 74
    language: str = "en"
    production_country: str = "United States of America"
    country_label: str = "USA"
    no_country_label: str = ABSENT
    nested_min_minutes: float = 84
    dropped_genres: Sequence[str] = ("TV Movie",)
    genre_renames: Mapping[str, str] = field(
        default_factory=lambda: {"Science Fiction": "Sci-Fi"}
    )
    nested_lowercase: Sequence[str] = TEXT_COLUMNS
    strict: bool = False
    table_positions: Mapping[int, Sequence[int]] = field(
        default_factory=lambda: {
            2018: (2, 3, 4, 5),
            2019: (3, 4, 5, 6),
            2020: (3, 4, 5, 6),
        }
    )
    title_years: Mapping[int, int] = field(default_factory=dict)
    title_header: str = "Title"
    credit_header: str = "Cast and crew"


DEFAULT_RULES = CatalogRules()
