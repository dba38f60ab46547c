"""Compare sketch estimates with exact results, using enough data to produce approximation error."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from reelcare.plans.claims.estimates import (
    approx_brand_overlap,
    approx_claim_lag_quantiles,
    approx_heavy_keys,
    approx_plan_patients,
)
from tests.support import sort_rows, query, rows


@pytest.fixture(params=["odd_dir", "large_sample_dir"])
def data(request):
    return request.getfixturevalue(request.param)


def test_distinct_patients_per_plan_and_year(spark, data, tmp_path):
    exact_rows = query(
        data,
        """SELECT plan_id, year(service_date), count(*), count(DISTINCT patient_id) FROM claims
        WHERE patient_id IS NOT NULL AND plan_id IS NOT NULL AND service_date IS NOT NULL
        GROUP BY CUBE (1, 2)""",
    )
    approx_rows, exact_rows = rows(
        approx_plan_patients(spark, data, str(tmp_path))
    ), sort_rows(exact_rows)
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for (*_, estimate), (*_, exact_count) in zip(approx_rows, exact_rows):
        assert estimate >= 1 and abs(estimate - exact_count) <= max(
            0.05 * exact_count, 2
        )
    stored_df = spark.read.parquet(f"{tmp_path}/plan_month_summaries")
    assert stored_df.selectExpr("max(length(patients))").first()[0] < 10_000


def test_claim_lag_quantiles(spark, data):
    groups = query(
        data,
        """SELECT feed, year(service_date), list_sort(list(loaded_at::DATE - service_date))
        FROM claims WHERE service_date IS NOT NULL GROUP BY ALL""",
    )
    lags = {(feed, year): values for feed, year, values in groups}
    approx_rows = rows(approx_claim_lag_quantiles(spark, data))
    assert len(approx_rows) == 5 * len(lags)
    for feed, year, pct, count, lag in approx_rows:
        values = lags[feed, year]
        assert count == len(values) and lag in values
        assert bisect_left(values, lag) <= (pct / 100 + 0.005) * count + 1
        assert bisect_right(values, lag) >= (pct / 100 - 0.005) * count - 1


def test_heavy_keys(spark, data):
    approx_rows = rows(approx_heavy_keys(spark, data))
    for column in ("plan_id", "patient_id", "code"):
        counts = dict(
            query(data, f"SELECT {column}, count({column}) FROM claims GROUP BY 1")
        )
        total = sum(counts.values())
        heavy_hitters = {
            value: stats for name, value, *stats in approx_rows if name == column
        }
        assert {
            value for value, count in counts.items() if count >= 0.01 * total
        } <= set(heavy_hitters)
        for value, (estimate, total_rows) in heavy_hitters.items():
            assert total_rows == total and counts[value] >= 0.005 * total
            assert abs(estimate - counts[value]) <= 0.0025 * total + 1


def test_brand_overlap(spark, data):
    brands = query(
        data,
        """SELECT brand, list(DISTINCT patient_id) FROM claims JOIN code_lists USING (code)
        WHERE list_name LIKE 'drugs%' AND brand IS NOT NULL AND patient_id IS NOT NULL
        GROUP BY brand""",
    )
    patients = {brand: set(ids) for brand, ids in brands}
    approx_rows = rows(approx_brand_overlap(spark, data))
    assert [row[:2] for row in approx_rows] == list(combinations(sorted(patients), 2))
    for a, b, approx_intersection, approx_union in approx_rows:
        exact_union = len(patients[a] | patients[b])
        assert 0 <= approx_intersection <= approx_union
        assert abs(approx_union - exact_union) <= 0.05 * exact_union + 2
        assert (
            abs(approx_intersection - len(patients[a] & patients[b]))
            <= 0.05 * exact_union + 2
        )
