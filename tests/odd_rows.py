"""Small edge-case input tables with many ties, duplicates, nulls and boundary values.

All people, films, patients and malformed strings are synthetic test data.
"""

from __future__ import annotations

import datetime as dt
import html
import json
import random
from collections.abc import Callable, Sequence
from typing import Any

NAN = float("nan")
TITLES = [
    *(f"The Tin Kite {n}" for n in range(40)),
    *[
        "Untitled",
        "UNTITLED",
        "NA",
        "null",
        "x",
        " ",
        "",
        'Say "When", Ann',
        "Line\nBreak",
        "Öl 🎬",
    ],
]
PEOPLE = [
    *(f"Player {letter}" for letter in "ABCDEFGHIJKLMNOPQRSTUVWX"),
    *[
        "O'Neil None",
        'Al "True" D\'Arc',
        "Back\\Slash",
        "Łucja\xa0Ż",
        "unknown",
        "",
        None,
    ],
]
GENRES = ["Drama", "Musical", "Music", "Science Fiction", "TV Movie", "War"]
US = "United States of America"
PATIENTS = [
    *map(str, range(100, 140)),
    "0",
    "0",
    "0",
    "0101",
    "",
    "1234567890123456",
    None,
]
PLANS = [
    "0004200001",
    "0007000001",
    "0007000001",
    "0000000002",
    "0000000003",
    "unlisted",
    None,
]
BRANDS = ["QUORVA", "WEMBRAL", "SKELDOR", "QUORVA ", "MORVUND", "OXTHEL", None]
DRUG_CODES = [f"00{n}" for n in range(10)]
DIAGNOSES = ["E66", "E66.0", "E66.01", "E66.2", "E66.3", "Z68.53", "O99.210"]
OTHER_CODES = ["O99.215", "O99.216", "O99.845", "I10", "E11.9", "O24.1", "43644"]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict[str, Any]]]:
    """Generate edge-case rows for all twelve input tables, keyed by table name."""
    rng = random.Random(seed)
    return {**_film_tables(rng), **_claims_tables(rng)}


def _random_rows(
    rng: random.Random, count: int, **columns: Sequence | Callable
) -> list[dict[str, Any]]:
    return [
        {
            name: source() if callable(source) else rng.choice(source)
            for name, source in columns.items()
        }
        for _ in range(count)
    ]


def _film_tables(rng: random.Random) -> dict[str, list[dict[str, Any]]]:
    row_numbers = iter(rng.sample(range(-50, 5000), 1000))

    def literal_factory(
        *choices: Sequence, keys: Sequence[str] = ("name",), max_items: int = 3
    ) -> Callable:
        def make_literal() -> str | None:
            size = rng.randint(0, max_items)
            text = repr(
                [dict(zip(keys, map(rng.choice, choices))) for _ in range(size)]
            )
            return rng.choices(
                [text, text[:-2], f"{text} x", "5.5", None], [40, 1, 1, 1, 1]
            )[0]

        return make_literal

    def make_credit_text() -> str:
        names = [name or "" for name in rng.sample(PEOPLE, 6)]
        cast = ", ".join(names[2 : rng.randint(3, 6)])
        variants = [f"{names[0]} (director); {names[1]} (screenplay); {cast}", cast, ""]
        return rng.choices(
            [*variants, f"{names[0]}, {names[1]} (directors); {cast}"], [5, 1, 1, 1]
        )[0]

    def make_html_table() -> str:
        header = rng.choices(["<th>Title</th>", "<th>Name</th>"], [9, 1])[0]
        html_rows = [
            f'<tr><th colspan="2">Opens</th>{header}<TH>Cast and<br>crew\n</TH></tr>'
        ]
        for row_index in range(rng.randint(0, 3)):
            month = "" if row_index else "<th ROWSPAN=9>May</th>"
            title = f'<a title="a > b">{html.escape(rng.choice(TITLES))}</a>'
            html_rows.append(
                f"<tr>{month}<td>1</td><td>{title}</td><td>{html.escape(make_credit_text())}</td></tr>"
            )
        footer = rng.choice(
            ["", "", '<tr><td colspan="6">More</td></tr>', "<tr><td>2</td></tr>"]
        )
        return f"<table>{''.join(html_rows)}{footer}</table>"

    def make_html_page() -> str | None:
        tables = "<!-- <table><tr><td>old</td></tr></table> -->".join(
            make_html_table() for _ in range(rng.choice([0, 4, 8, 8, 8]))
        )
        return rng.choices([f"<html><body>{tables}</body></html>", None], [9, 1])[0]

    def make_response_body() -> str | None:
        genres = [
            {"name": rng.choice([*GENRES, None])} for _ in range(rng.randint(0, 3))
        ]
        text = json.dumps({"genres": genres, "languages": [{"name": "en"}]})
        return rng.choices(
            [text, text[:-1], f"{text}]", '{"ok": false}', None], [20, 1, 1, 1, 1]
        )[0]

    film_ids = [*map(str, range(1, 60)), "007", "x7", "7 ", "1" * 19, "", None]
    return {
        "films_flat": _random_rows(
            rng,
            90,
            row_no=lambda: next(row_numbers),
            movie_title=[
                *(f"{t}\xa0" for t in TITLES),
                "The Tin Kyte 1",
                "Teh Tin Kite 22",
                "x",
                None,
            ],
            director_name=PEOPLE,
            actor_1_name=PEOPLE,
            actor_2_name=PEOPLE,
            actor_3_name=[*PEOPLE[:3], None, None],
            genres=lambda: "|".join(rng.choices([*GENRES, ""], k=rng.randint(0, 3))),
            country=[*["USA", "UK"] * 6, "usa", None],
            title_year=[*[1971.0, 2001.0, 2002.9] * 4, 1970.0, 1970.5, NAN, None],
            duration=[*[74.0, 100.0, 121.0] * 4, 73.9, NAN, None],
            rating=[0.0, 5.5, 7.25, 9.0, NAN, None],
        ),
        "films_nested": _random_rows(
            rng,
            200,
            row_no=lambda: next(row_numbers),
            film_id=film_ids,
            title=[*TITLES[15:], None],
            original_language=[*["en"] * 12, "EN", None],
            release_date=[
                *["1971-01-01", "2000-02-29", "2001-06-01", "2002-06-01", "2015-01-01"]
                * 5,
                *[
                    "1970-12-31",
                    "2001-02-29",
                    "2001-6-1",
                    "2001",
                    "2001-06-01\n",
                    "soon",
                    None,
                ],
            ],
            runtime=[*[84.0, 99.0] * 8, 83.0, NAN, None],
            genres=literal_factory([*GENRES * 5, None]),
            production_countries=literal_factory(
                [US, US, US, "Côte d'Ivoire", None], max_items=2
            ),
            overview=['a, "b"\r\n\\', " ", "", "N/A", None],
            vote_average=[0.0, 4.5, 6.1, 8.3, NAN, None],
            vote_count=[0, 1, 30, 2_000_000_000, None],
        ),
        "film_credits": _random_rows(
            rng,
            90,
            row_no=lambda: next(row_numbers),
            film_id=[*film_ids[5:], "900"],
            cast_list=literal_factory(
                PEOPLE[19:],
                ["A\tB", "\u200b\U000e0041", ""],
                keys=("name", "character"),
                max_items=5,
            ),
            crew_list=literal_factory(
                ["Director", "Director", "director", None],
                PEOPLE[20:],
                [True, False, None],
                keys=("job", "name", "credited"),
            ),
        ),
        "film_pages": _random_rows(
            rng,
            16,
            page_id=lambda: next(row_numbers),
            url=["https://films.example/list"],
            list_year=[2017, 2018, 2018, 2019, 2019, 2020],
            html=make_html_page,
        ),
        "film_lookups": _random_rows(
            rng,
            120,
            search_title=TITLES,
            hit_rank=[2, 3],
            movie_id=[1, 2],
            body=make_response_body,
        ),
    }


def _claims_tables(rng: random.Random) -> dict[str, list[dict[str, Any]]]:
    end_date = dt.date(2024, 3, 10)
    days_back = [
        731,
        730,
        729,
        799,
        800,
        400,
        365,
        200,
        140,
        139,
        110,
        109,
        79,
        40,
        19,
        11,
        0,
    ]
    dates = [
        *(end_date - dt.timedelta(days) for days in days_back),
        dt.date(1900, 1, 1),
        None,
    ]
    load_times = [
        dt.datetime(2022, 12, 31, 23, 59, 59),
        dt.datetime(2024, 2, 29, 23, 59, 59, 999999),
    ]
    load_times += [
        dt.datetime(2023, 1, 1),
        dt.datetime(2024, 3, 1),
        dt.datetime(2024, 4, 9, 12),
    ]
    codes = [*DRUG_CODES, *DIAGNOSES, *OTHER_CODES]

    def make_claims(
        count: int, feeds: Sequence[str], service_dates: Sequence
    ) -> list[dict[str, Any]]:
        claim_lines = _random_rows(
            rng,
            count,
            claim_id=range(150),
            line_no=[1, 2],
            feed=feeds,
            patient_id=PATIENTS,
            plan_id=PLANS,
            service_date=service_dates,
            code=[*codes, "e6601", "1", "??", "", None],
            loaded_at=load_times,
        )
        for line in claim_lines:
            patient_index = PATIENTS.index(line["patient_id"])
            line["person_id"] = rng.choices(
                [patient_index, patient_index + 1, None], [30, 2, 2]
            )[0]
        return claim_lines

    def make_code_list(
        name: str, count: int, **columns: Sequence
    ) -> list[dict[str, Any]]:
        return _random_rows(rng, count, list_name=[name], **columns)

    other_feeds = ["pharmacy_b", "medical_a", "medical_b"]
    plan_names = [
        "Acme Gold",
        "ACME GOLD",
        "Acme Gold ",
        "Örn Mutual",
        "örn mutual",
        None,
    ]
    sparse_plan_ids = [*PLANS, None, None, None]
    descriptions = [
        "Type 2 diabetes",
        "Diabetes type 2",
        "Diabetes typeII",
        "DIABETES TYPE||",
    ]
    descriptions += ["Diabetes type II or unspecified type", "type 2 fracture", None]
    months = [dt.date(2023, month, 1) for month in (7, 8, 9, 11, 12)]
    return {
        "claims": make_claims(600, ["pharmacy_a", *other_feeds], dates)
        + make_claims(
            30, other_feeds, [end_date + dt.timedelta(1), dt.date(2030, 1, 1)]
        ),
        "patient_ref": _random_rows(
            rng,
            60,
            patient_id=[*PATIENTS[4:], "000102", "1234567890123459"],
            age=[-1, 0, 12, 13, 17, 18, 26, 40, 65, 66, 200, None],
            gender=["F", "M", "-", None],
            **{
                f"{kind}_plan_y{n}": sparse_plan_ids
                for kind in ("frequent", "recent")
                for n in range(3)
            },
        ),
        "patient_bmi": _random_rows(
            rng,
            60,
            patient_id=PATIENTS,
            bmi_band=[
                "BMI 27-29.9",
                "BMI 40+",
                "bmi 40+",
                "Other or unspecified obesity",
                "-",
                None,
            ],
        ),
        "formulary": _random_rows(
            rng,
            500,
            plan_id=PLANS,
            brand=[*BRANDS[:4], *BRANDS[:2], None],
            snapshot_month=[*months, dt.date(2023, 10, 23), dt.date(2024, 1, 1), None],
            coverage_status=["COVERED", "COVERED", "PREFERRED", None],
            lives=[-5, 10, 10, None, None],
        ),
        "code_lists": [
            *make_code_list(
                "drugs_a",
                16,
                code=[*DRUG_CODES[:7], None],
                brand=BRANDS,
                is_branded=["Y", "N", None],
            ),
            *make_code_list(
                "drugs_b",
                9,
                code=DRUG_CODES[6:],
                brand=BRANDS,
                drug_class=["GLP1", "OTHERS", "ORAL", None],
                patient_type=["TYPE 2", None],
            ),
            *make_code_list("diagnosis_list", 20, code=DIAGNOSES),
            *make_code_list(
                "diagnosis_dim", 30, code=[*DIAGNOSES, *OTHER_CODES[:3], None]
            ),
            *make_code_list(
                "diagnosis_text",
                20,
                code=["E11.9", "O24.1", None],
                description=descriptions,
            ),
            *make_code_list("procedure_list", 2, code=["43644"]),
            *make_code_list(
                "comorbidity_codes",
                9,
                code=["I10", "E11.9", None],
                code_group=["DX_HYP", "DX_X"],
            ),
        ],
        "payer_plans": _random_rows(
            rng,
            30,
            plan_id=[plan for plan in PLANS if plan != "unlisted"],
            plan_source=["plans_a", "plans_b", "bridge"],
            payment_method=["CASH", "COMMERCIAL", None],
            plan_name=plan_names,
            org_name=plan_names,
            relationship=["ONE TO MANY", "MANY TO MANY", "ONE TO ONE", None],
        ),
        "opt_in_sheet": _random_rows(
            rng,
            6,
            plan_name=plan_names,
            relation=["PLAN"],
            opt_in=["OPT-OUT", "PENDING", None],
        ),
    }
