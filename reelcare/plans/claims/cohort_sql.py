"""The cohort step as a table-valued function, for analysts who work in SQL:

    SELECT patient_id, cohorts
    FROM cohort_claims('rx_focus,dx_obesity', DATE '2023-01-01', current_date(), 'cohort_code_sets')

The function is defined in SQL. Spark inlines its body into the calling query's plan, so a call
runs no Python, and its date filter is pushed down to the claims scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reelcare.functions.sql import quoted, text_literal
from reelcare.operators.stacking import union_with_labels
from reelcare.plans.claims.code_sets import code_set_tables
from reelcare.plans.claims.cohorts import COMORBIDITY_COHORTS
from reelcare.plans.claims.study import DEFAULT_STUDY, StudyConfig
from reelcare.sources.partitions import date_condition
from reelcare.sources.tables import read_table

FUNCTION_NAME = "cohort_claims"

_LINE_COLUMNS = (
    "claim_id",
    "line_no",
    "feed",
    "patient_id",
    "person_id",
    "service_date",
    "code",
)
_STUDY_COHORTS_ARG = (
    "rx_injectable,rx_any,rx_focus,dx_obesity,rx_glp1,px_obesity,dx_t2d"
)
_WINDOW_END = (
    "(SELECT max(service_date) FROM cohort_claims_lines WHERE feed = :anchor_feed)"
)
_WINDOW = f"date_sub({_WINDOW_END}, :window_days), {_WINDOW_END}"
_MONTHLY_CALLS_SQL = f"""
    SELECT 1 AS call_no, * FROM cohort_claims(:study, {_WINDOW}, 'cohort_code_sets')
    UNION ALL
    SELECT 2, * FROM cohort_claims(:comorbidities, {_WINDOW}, 'comorbidity_code_sets')
"""


def register_cohort_function(
    claims: DataFrame, code_sets: Mapping[str, DataFrame], name: str = FUNCTION_NAME
) -> None:
    """Register ``name(wanted, first_day, last_day, code_set)`` in the claims' Spark session.

    The function returns the claim lines dated from ``first_day`` to ``last_day`` whose code is in
    one of the comma-separated cohorts in ``wanted``. The ``cohorts`` column lists the matching
    cohorts in the requested order. ``code_set`` selects one of ``code_sets``, each a table of
    ``cohort`` and ``code``; any other name raises an error. The date bounds may be subqueries, and
    a null bound returns no rows.

    The inputs are registered as the temporary views ``<name>_lines`` and ``<name>_codes``.
    """
    lines_view = quoted(f"{name}_lines")
    codes_view = quoted(f"{name}_codes")
    claims.createOrReplaceTempView(lines_view)
    tables = {
        set_name: table.select("cohort", "code")
        for set_name, table in code_sets.items()
    }
    union_with_labels(tables, "set_name").createOrReplaceTempView(codes_view)
    valid_names = ", ".join(map(text_literal, code_sets))
    error_prefix = text_literal(f"the code sets are {', '.join(code_sets)}, not ")
    requested_cohorts = "split(trim(wanted), ' *, *')"
    # The redundant hash join key gives the join its own shuffle, so a skewed code can be split.
    claims.sparkSession.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {quoted(name)}(
            wanted STRING, first_day DATE, last_day DATE, code_set STRING)
        RETURNS TABLE
        COMMENT 'The claim lines of a window whose code is in one of the wanted cohorts'
        RETURN
        SELECT {", ".join(f"line.{column}" for column in _LINE_COLUMNS)},
            array_join(array_intersect({requested_cohorts}, listed.holders), ',') AS cohorts
        FROM {lines_view} AS line
        JOIN (
            SELECT set_name, code, collect_set(cohort) AS holders
            FROM {codes_view}
            GROUP BY set_name, code
        ) AS listed ON line.code = listed.code AND xxhash64(line.code) = xxhash64(listed.code)
        WHERE set_name = if(code_set IN ({valid_names}), code_set, raise_error({error_prefix} || code_set))
            AND arrays_overlap({requested_cohorts}, listed.holders)
            AND {date_condition(claims, "service_date", "first_day", "last_day")}
    """)


def setup_cohort_function(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> None:
    """Register ``cohort_claims`` using the claims and both code set tables from ``data_dir``."""
    claims = read_table(spark, data_dir, "claims", months=True)
    register_cohort_function(claims, code_set_tables(spark, data_dir, study))


def cohort_sql_calls(
    spark: SparkSession, data_dir: str, study: StudyConfig = DEFAULT_STUDY
) -> DataFrame:
    """Run the monthly job's two cohort queries in SQL: study cohorts and comorbidities.

    ``cohort_claims`` remains registered for later queries.
    """
    setup_cohort_function(spark, data_dir, study)
    params = {
        "study": _STUDY_COHORTS_ARG,
        "comorbidities": ",".join(COMORBIDITY_COHORTS),
        "anchor_feed": study.anchor_feed,
        "window_days": study.window_days,
    }
    return spark.sql(_MONTHLY_CALLS_SQL, params)
