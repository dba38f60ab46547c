"""Tests for stream failures, checkpoint recovery and late data. All claims are synthetic."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from reelcare.definitions import build_duckdb_sql
from reelcare.jobs import JOBS
from reelcare.sources import files
from reelcare.sources.schemas import SCHEMAS
from reelcare.streaming import runner
from reelcare.streaming.patient_streams import (
    stream_fills_after_diagnosis,
    stream_patient_cohorts,
    stream_treatment_episodes,
)
from reelcare.streaming.payer_streams import stream_distinct_claims
from reelcare.streaming.runner import StreamSettings, deduplicate_stream
from tests.odd_rows import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    make_claim,
    parse_date,
    rows,
    stopping_at,
    write_table,
    write_tables,
)

CODES = [
    {"code": "E66", "list_name": "diagnosis_list"},
    {"code": "001", "list_name": "drugs_a"},
]


class LandingZone:
    """An input directory where one table is delivered incrementally and the rest are static."""

    def __init__(self, base_dir, table, **static_tables):
        self.data = str(base_dir / "in")
        self.out = str(base_dir / "out")
        self._folder = base_dir / "in"
        self._table = table
        self._files = 0
        for name in SCHEMAS.keys() - {table}:
            write_table(
                self._folder / f"{name}.parquet", name, static_tables.get(name, [])
            )
        (self._folder / f"{table}.parquet").mkdir()

    def deliver(self, *records, days_old=0):
        self._files += 1
        path = self._folder / f"{self._table}.parquet/{self._files}.parquet"
        write_table(path, self._table, records)
        os.utime(path, (timestamp := time.time() - days_old * 86_400, timestamp))
        return path


@pytest.mark.parametrize(
    ("name", "table", "after_commit"),
    [
        ("stream_patient_cohorts", "claims", True),
        ("stream_fills_after_diagnosis", "claims", False),
        ("stream_treatment_episodes", "claims", True),
        ("stream_distinct_claims", "claims", True),
        ("stream_plan_activity", "claims", False),
        ("stream_best_guess_plan", "claims", True),
        ("stream_formulary_status", "formulary", False),
        ("stream_film_pages", "film_pages", True),
    ],
)
def test_stream_recovers_from_commit_failure_and_ingests_old_files(
    shuffling_spark, tmp_path, monkeypatch, name, table, after_commit
):
    tables = make_edge_case_tables(seed=8)
    landing = LandingZone(tmp_path, table, **tables)
    landing.deliver(*tables[table][::2])
    landing.deliver(*tables[table][::3])
    job_args = shuffling_spark, landing.data, landing.out
    one_file_per_batch = StreamSettings(batch_bytes=1)
    commit_func_name = "publish" if name == "stream_distinct_claims" else "publish_text"
    with (
        stopping_at(monkeypatch, files, commit_func_name, call=2, after=after_commit),
        pytest.raises(StreamingQueryException, match="Stopped"),
    ):
        JOBS[name](*job_args, settings=one_file_per_batch)
    landing.deliver(*tables[table][1::2], days_old=365)
    result_df = JOBS[name](*job_args, settings=one_file_per_batch)
    assert_matches_sql(result_df, landing.data, build_duckdb_sql(name))
    assert result_df.sparkSession is shuffling_spark


def test_stream_reads_columns_by_source_name(spark, tmp_path):
    landing = LandingZone(tmp_path, "claims")
    path = landing.deliver(make_claim("1", "2024-01-01"))
    pq.write_table(
        pq.read_table(path).rename_columns({"service_date": "Service Date"}), path
    )
    assert rows(stream_distinct_claims(spark, landing.data)) == [
        (1, "1", None, parse_date("2024-01-01"))
    ]


def test_deduplicate_stream_uses_partial_aggregation_without_python_udfs(
    spark, tmp_path, capsys
):
    deduplicate_stream(
        spark.readStream.schema("n int").parquet(str(tmp_path))
    ).explain()
    plan = capsys.readouterr().out
    assert "partial_min" in plan and "Arrow" not in plan and "Python" not in plan


def test_claim_headers_are_deduplicated_across_runs(spark, tmp_path):
    landing = LandingZone(tmp_path, "claims")
    landing.deliver(make_claim(None, "2024-01-01"), make_claim("1", "2021-12-31"))
    assert stream_distinct_claims(spark, landing.data, landing.out).count() == 1
    landing.deliver(
        make_claim(None, "2024-01-01", feed="medical_b"), make_claim("1", "2022-01-01")
    )
    headers_df = stream_distinct_claims(spark, landing.data, landing.out)
    assert rows(headers_df, "patient_id") == [(None,), ("1",)]


def test_single_file_source_is_batched_and_rejects_modified_input(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    claims = [make_claim(str(i), "2024-01-01") for i in range(9)]
    data_dir = write_tables(tmp_path / "in", claims=claims)
    settings = StreamSettings(state_partitions=5)
    assert (
        stream_distinct_claims(
            session, data_dir, str(tmp_path), settings=settings
        ).count()
        == 9
    )
    checkpoint_dir = tmp_path / "distinct_claims/progress"
    assert len(list(checkpoint_dir.glob("commits/[0-9]*"))) == 3
    assert len(list(checkpoint_dir.glob("state/0/[0-9]*"))) == 5
    assert session.conf.get("spark.sql.shuffle.partitions") == "200"

    write_tables(tmp_path / "in", claims=claims[:1])
    with pytest.raises(ValueError, match="input has changed"):
        stream_distinct_claims(session, data_dir, str(tmp_path))


@pytest.mark.parametrize(("partitions", "batches"), [(1, 4), (2, 2)])
def test_backlog_batch_size_scales_with_state_partitions(
    spark, tmp_path, monkeypatch, partitions, batches
):
    landing = LandingZone(tmp_path, "claims")
    paths = [landing.deliver(make_claim(str(i % 3), "2024-01-01")) for i in range(4)]
    monkeypatch.setattr(runner, "_TASK_BYTES", paths[0].stat().st_size + 100)
    settings = StreamSettings(state_partitions=partitions)
    plans_df = JOBS["stream_best_guess_plan"](
        spark, landing.data, landing.out, settings=settings
    )
    assert rows(plans_df, "patient_id", "claim_count") == [("0", 1), ("1", 1), ("2", 1)]
    assert (
        len(list(tmp_path.glob("out/best_guess_plan/progress/commits/[0-9]*")))
        == batches
    )


def test_stream_from_external_session_uses_rocksdb_and_caps_partition_bytes(
    spark, tmp_path
):
    session = spark.newSession()
    landing = LandingZone(tmp_path, "claims")
    session.conf.unset(provider_key := "spark.sql.streaming.stateStore.providerClass")
    landing.deliver(make_claim("1", "2024-01-01"))
    assert stream_distinct_claims(session, landing.data, landing.out).count() == 1
    assert (
        "RocksDBStateStore"
        in (tmp_path / "out/distinct_claims/progress/offsets/0").read_text()
    )
    assert "HDFSBacked" in session.conf.get(provider_key)

    def get_max_partition_bytes():
        job = runner.StreamJob(session, "scan", landing.out, StreamSettings())
        stream_session = job.source(landing.data, "claims").sparkSession
        return stream_session.conf.get("spark.sql.files.maxPartitionBytes")

    assert get_max_partition_bytes() == str(16 << 20)
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    assert get_max_partition_bytes() == "1m"


def test_cohort_membership_follows_rolling_window(spark, tmp_path):
    landing = LandingZone(tmp_path, "claims", code_lists=CODES)

    def run_cohort_stream():
        cohorts_df = stream_patient_cohorts(spark, landing.data, landing.out)
        return [(patient_id, str(date)) for patient_id, _, date in rows(cohorts_df)]

    assert run_cohort_stream() == []
    diagnoses = [
        ("old", "2021-01-01"),
        ("both", "2021-06-01"),
        ("both", "2023-06-01"),
        ("both", "2030-01-01"),
    ]
    landing.deliver(
        *(make_claim(*diagnosis, feed="medical_a") for diagnosis in diagnoses)
    )
    assert run_cohort_stream() == []
    landing.deliver(make_claim(None, "2022-01-01"))
    assert run_cohort_stream() == [("both", "2021-06-01"), ("old", "2021-01-01")]
    landing.deliver(make_claim(None, "2023-12-01"))
    assert run_cohort_stream() == [("both", "2023-06-01")]


def test_late_arriving_fill_merges_two_episodes(spark, tmp_path):
    landing = LandingZone(tmp_path, "claims", code_lists=CODES)
    landing.deliver(
        *(
            make_claim("1", d, code="001")
            for d in ("2024-01-01", "2024-04-30", "2024-06-30")
        )
    )
    assert stream_treatment_episodes(spark, landing.data, landing.out).count() == 3
    landing.deliver(
        *(make_claim("1", d, code="001") for d in ("2024-03-01", "2024-01-01"))
    )
    assert rows(stream_treatment_episodes(spark, landing.data, landing.out)) == [
        ("1", parse_date("2024-01-01"), parse_date("2024-04-30"), 3),
        ("1", parse_date("2024-06-30"), parse_date("2024-06-30"), 1),
    ]


def test_late_arriving_diagnosis_matches_existing_fills(spark, tmp_path):
    landing = LandingZone(tmp_path, "claims", code_lists=CODES)
    dates = ["2023-12-31", "2024-01-01", "2024-03-31", "2024-04-01"]
    landing.deliver(*(make_claim("1", date, code="001") for date in dates))
    assert stream_fills_after_diagnosis(spark, landing.data, landing.out).count() == 0
    landing.deliver(make_claim("1", "2024-01-01", feed="medical_b"))
    matched_df = stream_fills_after_diagnosis(spark, landing.data, landing.out)
    assert rows(matched_df, "fill_date") == [(parse_date(date),) for date in dates[1:3]]
