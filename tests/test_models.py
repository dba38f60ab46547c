"""Tests for model accuracy on held-out data and for test-label leakage."""

from __future__ import annotations

import ast
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from reelcare.definitions import build_duckdb_sql
from reelcare.models.embeddings import film_embedding_neighbours
from reelcare.models.film_models import film_genre_model, film_rating_model
from reelcare.models.patient_models import bmi_band_model, treatment_start_model
from reelcare.models.shelves import film_genre_clusters
from reelcare.models.training import ModelRun, build_feature_hashing_stages
from reelcare.sources.releases import Published
from reelcare.workspace import run_together
from tests.odd_rows import DRUG_CODES, PATIENTS, make_edge_case_tables
from tests.support import (
    Stopped,
    assert_same_rows,
    make_claim,
    query,
    rows,
    stopping_at,
    write_tables,
)

HELD_OUT_PATIENTS = [patient for patient in PATIENTS if patient and patient[-1] in "37"]


def get_genres_by_key(data_dir, key_expr):
    def parse_genres(text):
        try:
            return {record["name"] for record in ast.literal_eval(text)} - {None}
        except (SyntaxError, TypeError, ValueError):
            return set()

    films = query(
        data_dir, f"SELECT {key_expr}, genres FROM films_nested ORDER BY row_no"
    )
    return {key: parse_genres(text) for key, text in films}


def group_by_split(predictions_df):
    splits = defaultdict(list)
    for row in predictions_df.collect():
        assert row[-1] is not None
        splits[row.data_split].append(row)
    return splits["train"], splits["test"]


def read_report(spark, model_dir):
    return Published(spark, str(model_dir)).read("report").first()


def test_feature_hashing_keeps_all_tokens_when_vocabulary_exceeds_width(spark):
    tokens_df = spark.range(5000).selectExpr("array(string(id)) AS tokens")
    model = Pipeline(stages=build_feature_hashing_stages("tokens", width=64)).fit(
        tokens_df
    )
    vectors = [row.features for row in model.transform(tokens_df).collect()]
    assert {(vector.size, vector.numNonzeros()) for vector in vectors} == {(64, 1)}


def test_rating_model_beats_mean_baseline(spark, sample_dir, tmp_path):
    train, test = group_by_split(film_rating_model(spark, sample_dir, str(tmp_path)))
    ratings = np.array([row.rating for row in test])
    rmse = np.sqrt(np.mean((ratings - [row.predicted_rating for row in test]) ** 2))
    baseline = np.sqrt(np.mean((ratings - np.mean([row.rating for row in train])) ** 2))
    assert rmse <= 0.8 * baseline
    report = read_report(spark, tmp_path / "film_rating")
    assert tuple(report) == pytest.approx((len(test), rmse, baseline))
    model_path = Published(spark, f"{tmp_path}/film_rating").path("model")
    assert len(PipelineModel.load(model_path).stages) == 3


def test_interrupted_run_preserves_previous_model_and_predictions(
    spark, empty_dir, odd_dir, tmp_path, monkeypatch
):
    film_rating_model(spark, empty_dir, str(tmp_path))
    with stopping_at(monkeypatch, ModelRun, "report"), pytest.raises(Stopped):
        film_rating_model(spark, odd_dir, str(tmp_path))
    published = Published(spark, f"{tmp_path}/film_rating")
    assert len(PipelineModel.load(published.path("model")).stages) == 1
    assert rows(published.read("predictions")) == []
    assert published.read("report").first().test_rows == 0


def test_genre_model_beats_most_frequent_baseline(spark, sample_dir, tmp_path):
    train, test = group_by_split(film_genre_model(spark, sample_dir, str(tmp_path)))
    genres = get_genres_by_key(sample_dir, "row_no")
    ((most_frequent, _),) = Counter(
        g for row in train for g in genres[row.row_no]
    ).most_common(1)
    hit_rate = np.mean([row.predicted_genre in genres[row.row_no] for row in test])
    baseline = np.mean([most_frequent in genres[row.row_no] for row in test])
    assert hit_rate >= baseline + 0.4
    report = read_report(spark, tmp_path / "film_genre")
    assert tuple(report) == pytest.approx((len(test), hit_rate, baseline))


def test_bmi_band_model_beats_most_frequent_baseline(spark, sample_dir, tmp_path):
    train, test = group_by_split(bmi_band_model(spark, sample_dir, str(tmp_path)))
    ((most_frequent, _),) = Counter(row.known_band for row in train).most_common(1)
    accuracy = np.mean([row.predicted_band == row.known_band for row in test])
    baseline = np.mean([row.known_band == most_frequent for row in test])
    assert accuracy >= baseline + 0.15
    report = read_report(spark, tmp_path / "bmi_band")
    assert tuple(report) == pytest.approx((len(test), accuracy, baseline))


def test_treatment_start_model_meets_auc_threshold(spark, large_sample_dir, tmp_path):
    train, test = group_by_split(
        treatment_start_model(spark, large_sample_dir, str(tmp_path))
    )
    pos_scores, neg_scores = (
        np.array([r.start_score for r in test if r.started == s]) for s in (1, 0)
    )
    auc = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    assert len(pos_scores) >= 100 and auc >= 0.67
    report = read_report(spark, tmp_path / "treatment_start")
    assert report.area_under_roc == pytest.approx(auc, abs=0.005)
    labels_sql = f"""
        WITH fills AS ({build_duckdb_sql("injectable_fills")}),
        cutoff AS (SELECT max(service_date) - 365 FROM claims WHERE feed = 'pharmacy_a')
        SELECT patient_id, coalesce(first_fill <= (FROM cutoff) + 365, false)::INT
        FROM (SELECT DISTINCT patient_id FROM claims WHERE service_date <= (FROM cutoff))
        LEFT JOIN (SELECT patient_id, min(service_date) AS first_fill FROM fills GROUP BY 1)
            USING (patient_id)
        WHERE patient_id IS NOT NULL AND coalesce(first_fill > (FROM cutoff), true)"""
    actual = [(row.patient_id, row.started) for row in train + test]
    assert_same_rows(actual, query(large_sample_dir, labels_sql))


def change_test_ratings(tables):
    for film in tables["films_nested"]:
        if film["release_date"] == "2015-01-01":
            film["vote_average"] = 1.0


def change_test_genres(tables):
    for film in tables["films_nested"]:
        if film["release_date"] == "2015-01-01":
            film["genres"] = "[{'name': 'Unseen'}]"


def change_test_bands(tables):
    for record in tables["patient_bmi"]:
        if record["patient_id"] in HELD_OUT_PATIENTS:
            record["bmi_band"] = "BMI under 25"


def change_test_starts(tables):
    for patient in HELD_OUT_PATIENTS:
        tables["claims"] += [
            make_claim(patient, "2024-01-01", code=code) for code in DRUG_CODES
        ]


@pytest.mark.parametrize(
    ("job", "change"),
    [
        (film_rating_model, change_test_ratings),
        (film_genre_model, change_test_genres),
        (bmi_band_model, change_test_bands),
        (treatment_start_model, change_test_starts),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, odd_dir, tmp_path, job, change
):
    tables = make_edge_case_tables()
    change(tables)
    changed_dir = write_tables(tmp_path, **tables)
    before, after = run_together(
        spark, lambda: rows(job(spark, odd_dir)), lambda: rows(job(spark, changed_dir))
    )
    assert [row[:-1] for row in after] != [row[:-1] for row in before]
    assert_same_rows(
        *([(row[0], row[-1]) for row in result] for result in (after, before))
    )


@pytest.mark.parametrize(
    ("patient_id", "expected"), [("1", "BMI 40+"), ("3", "BMI 30-34.9")]
)
def test_predicts_bmi_band_with_zero_or_one_training_label(
    spark, tmp_path, patient_id, expected
):
    bands = [{"patient_id": patient_id, "bmi_band": "BMI 40+"}]
    data_dir = write_tables(
        tmp_path, claims=[make_claim(patient_id, "2024-01-01")], patient_bmi=bands
    )
    assert rows(bmi_band_model(spark, data_dir), "predicted_band") == [(expected,)]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_genre_clusters_are_compact_with_exact_centroid_distances(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    row_nos, clusters, distances = map(
        np.array, zip(*rows(film_genre_clusters(spark, data_dir, str(tmp_path))))
    )
    genres = get_genres_by_key(data_dir, "row_no")
    assert list(row_nos) == [row_no for row_no in genres if genres[row_no]]
    names = sorted(set().union(*genres.values()))
    vectors = np.array(
        [[name in genres[row_no] for name in names] for row_no in row_nos], float
    )
    centroids = {
        cluster: vectors[clusters == cluster].mean(axis=0) for cluster in set(clusters)
    }
    assert set(centroids) <= set(range(12))
    expected_distances = (
        (vectors - [centroids[cluster] for cluster in clusters]) ** 2
    ).sum(axis=1)
    np.testing.assert_allclose(distances, expected_distances, atol=1e-9)
    assert (
        expected_distances.sum() <= 0.7 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )
    for cluster, genre, share in rows(spark.read.parquet(f"{tmp_path}/shelf_centres")):
        assert share == pytest.approx(centroids[cluster][names.index(genre)])


def test_embedding_neighbours_share_genres_without_shared_people(spark, sample_dir):
    neighbours = film_embedding_neighbours(spark, sample_dir).collect()
    genres = get_genres_by_key(sample_dir, "try_cast(film_id AS BIGINT)")
    disjoint = [
        row for row in neighbours if row.shared_people == 0 and genres[row.film_id]
    ]
    assert set(Counter(row.film_id for row in neighbours).values()) == {5}
    assert len(disjoint) > len(neighbours) / 10
    assert (
        np.mean([bool(genres[r.film_id] & genres[r.similar_film_id]) for r in disjoint])
        > 0.85
    )
