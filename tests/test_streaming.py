"""Test that streaming results match batch results regardless of micro-batch boundaries, failures and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from jobmart.cross_checks import render_cross_check_queries
from jobmart.errors import MissingInputError
from jobmart.plans.ingest import ingest_csv
from jobmart.sources.warehouse import Batch, Warehouse, read_table
from jobmart.streaming.live_figures import (
    stream_daily_postings,
    stream_quality_monitor,
    stream_skill_demand,
)
from jobmart.streaming.loading import stream_ingest_staging, stream_load_3nf
from jobmart.streaming.runner import Pace
from tests import brute_force
from tests.support import (
    LandingZone,
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    read_table_rows,
    write_csv,
)

SQL = render_cross_check_queries()
ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
STREAMING_METRIC_JOBS = [
    stream_daily_postings,
    stream_quality_monitor,
    stream_skill_demand,
]


def uncommit_last_batch(target: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the warehouse was updated."""
    last_commit = max(Path(target).glob("_checkpoints/*/commits/[0-9]"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


@pytest.mark.parametrize("job", [*STREAMING_METRIC_JOBS, stream_load_3nf])
def test_stream_is_idempotent_across_restarts_and_replays(
    spark, awkward, tmp_path, target, stopped_before_commit, job
):
    landing = LandingZone(tmp_path / "landing", awkward, "staging_jobs")
    assert job(spark, landing.source, target).isEmpty()

    landing.deliver(0)
    job(spark, landing.source, target, ONE_FILE_PER_BATCH)
    uncommit_last_batch(target)

    landing.deliver(1, 2)
    with stopped_before_commit(2):
        job(spark, landing.source, target, ONE_FILE_PER_BATCH)
    assert_matches_sql(
        job(spark, landing.source, target, ONE_FILE_PER_BATCH),
        awkward,
        SQL[job.__name__],
    )


def test_each_file_is_staged_exactly_once(
    spark, source, tmp_path, target, stopped_before_commit
):
    landing = LandingZone(tmp_path / "landing", source, "posting_files")
    landing.deliver(2)
    stream_ingest_staging(spark, landing.source, target)
    uncommit_last_batch(target)
    landing.deliver(0, 1)
    with stopped_before_commit(2):
        stream_ingest_staging(spark, landing.source, target, ONE_FILE_PER_BATCH)

    records = list(
        brute_force.iter_csv_records(read_table_rows(source, "posting_files"))
    )
    expected = [
        (file, record_number, *brute_force.typed_posting(fields).values())
        for file, record_number, fields in records
        if fields
    ]
    assert_same_rows(stream_ingest_staging(spark, landing.source, target), expected)
    assert read_table(spark, target, "overlong_records").count() == len(records) - len(
        expected
    )


def test_running_stream_processes_new_files(spark, awkward, tmp_path, target):
    landing = LandingZone(tmp_path / "landing", awkward, "staging_jobs")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_skill_demand,
            spark,
            landing.source,
            target,
            Pace(every="100 milliseconds"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            for part in range(3):
                landing.deliver(part)
                while not (
                    Warehouse(spark, target).has_published(Batch("skill_demand", part))
                    or future.done()
                ):
                    time.sleep(0.1)
            query.processAllAvailable()
        finally:
            query.stop()
    assert_matches_sql(future.result(), awkward, SQL["stream_skill_demand"])


def test_running_stream_processes_new_loads_and_keeps_state_off_heap(
    spark, tmp_path, target
):
    path = write_csv(tmp_path / "postings.csv", [{"job_title": "a"}], ["job_title"])
    ingest_csv(spark, path, target)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_daily_postings, spark, target, target, Pace(every="200 milliseconds")
        )
        try:
            for batch_id in range(2):
                while not (
                    Warehouse(spark, target).has_published(
                        Batch("daily_postings", batch_id)
                    )
                    or future.done()
                ):
                    time.sleep(0.1)
                if batch_id == 0:
                    ingest_csv(spark, path, target)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(future.result()) == [(None, None, 2, 1)]
    assert list(Path(target).glob("_checkpoints/*/state/**/*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_missing_landing_directory_raises(spark, tmp_path, target):
    with pytest.raises(MissingInputError):
        stream_load_3nf(spark, str(tmp_path), target)
    assert not Warehouse(spark, target).has("jobs")
