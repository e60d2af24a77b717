"""Test the read, shuffle and storage volumes of jobs that rewrite the model. All postings here are synthetic."""

import re
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pytest

from jobmart.plans import loads, model, star
from jobmart.plans.repair import rekey_jobs
from jobmart.sources.warehouse import Warehouse, read_table
from tests.support import assert_same_rows, md5, write_tables

JOBS = 4000
SKILLS = ("sql", "python", "spark", "scala", "excel")
LINK_COUNT = JOBS * len(SKILLS)


@pytest.fixture(scope="module")
def stored_model(tmp_path_factory) -> str:
    """Write a model in which 1% of jobs have an incorrect key, plus one new staged posting per existing job."""
    keys = [md5(f"{i}||||" if i % 100 else f"wrong {i}") for i in range(JOBS)]
    links = [(key, skill) for key in keys for skill in SKILLS]
    return write_tables(
        tmp_path_factory.mktemp("model"),
        skills=[{"skill_id": md5(skill), "skill": skill} for skill in SKILLS],
        jobs=[{"job_id": key, "job_title": str(i)} for i, key in enumerate(keys)],
        job_skills=[
            {"id": md5(f"{key}||{skill}"), "job_id": key, "skill_id": md5(skill)}
            for key, skill in links
        ],
        staging_jobs=[
            {"src_ord": i, "job_title": f"new {i}", "job_skills": SKILLS}
            for i in range(JOBS)
        ],
    )


@pytest.fixture
def task_total(spark, configure, tmp_path_factory) -> Iterator[Callable[[str], int]]:
    """Yield a function that sums a task metric from Spark's event log since the test started.

    Automatic broadcast joins are disabled to simulate large tables.
    """
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    jvm = spark._jvm
    sc = spark._jsc.sc()
    log_dir = tmp_path_factory.mktemp("events")
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener_args = (
        "test",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(*listener_args, conf)
    listener.start()
    sc.addSparkListener(listener)

    def sum_metric(metric: str) -> int:
        sc.listenerBus().waitUntilEmpty()
        (log_file,) = log_dir.glob("test*")
        return sum(map(int, re.findall(rf'"{metric}":(\d+)', log_file.read_text())))

    yield sum_metric
    sc.removeSparkListener(listener)
    listener.stop()


@pytest.fixture
def shuffled_bytes(task_total) -> Callable[[], int]:
    return partial(task_total, "Shuffle Bytes Written")


@pytest.fixture
def rows_read(task_total) -> Callable[[], int]:
    return partial(task_total, "Records Read")


def test_pack_keys_converts_digests_to_binary_and_round_trips_all_keys(spark):
    digest = md5("a")
    keys = [
        digest,
        digest.upper(),
        f"{digest}\n",
        digest[1:],
        "z" * 32,
        "\0" * 16,
        "61" * 16,
        "a" * 16,
        "é",
        "",
        None,
    ]
    packed_df = model.pack_keys(spark.createDataFrame(zip(keys), "job_id string"))
    assert packed_df.first()[0] == bytes.fromhex(
        digest
    ) and packed_df.distinct().count() == len(keys)
    assert_same_rows(model.unpack_keys(packed_df), zip(keys))


def test_load_limits_shuffle_bytes_per_link(spark, stored_model, shuffled_bytes):
    assert (
        loads.load_new_rows(Warehouse(spark, stored_model), Warehouse(spark))[
            "job_skills"
        ].rows
        == LINK_COUNT
    )
    assert shuffled_bytes() / LINK_COUNT < 80


def test_load_matches_existing_links_by_primary_key(spark, tmp_path, target):
    old_job_id = md5("old||||")
    new_job_id = md5("new||||")
    existing = [
        (md5(f"{new_job_id}||sql"), "another job", "another skill"),
        ("another key", old_job_id, md5("sql")),
    ]
    source = write_tables(
        tmp_path,
        jobs=[{"job_id": old_job_id}] * 2,
        job_skills=[
            {"id": link_id, "job_id": job_id, "skill_id": skill_id}
            for link_id, job_id, skill_id in existing
        ],
        staging_jobs=[
            {"src_ord": 1, "job_title": title, "job_skills": ["sql"]}
            for title in ("old", "new")
        ],
    )
    loads.load_new_rows(Warehouse(spark, source), Warehouse(spark, target))
    assert_same_rows(
        read_table(spark, target, "job_skills"),
        [*existing, (md5(f"{old_job_id}||sql"), old_job_id, md5("sql"))],
    )


def test_rekey_limits_shuffle_and_storage_bytes_per_link(
    spark, stored_model, target, shuffled_bytes
):
    rekeyed_df = rekey_jobs(spark, stored_model, target)
    assert sum(len(job.link_ids) for job in rekeyed_df.collect()) == LINK_COUNT
    assert shuffled_bytes() / LINK_COUNT < 100
    assert (
        sum(path.stat().st_size for path in Path(target).glob("job_skills/*/*.parquet"))
        / LINK_COUNT
        < 30
    )


def test_rekey_avoids_extra_scan_to_count_jobs(spark, stored_model, rows_read):
    """Allow two scans per table (hot key detection and rewrite), plus one to verify the jobs table."""
    rekey_jobs(spark, stored_model)
    assert rows_read() < 2 * LINK_COUNT + 3.5 * JOBS


def test_rekey_deduplicates_even_when_keys_are_unchanged(
    spark, tmp_path, target, as_if_large
):
    key, link_ids = md5("a||||"), [md5("link"), "z"]
    source = write_tables(
        tmp_path,
        jobs=[{"job_id": key, "job_title": "a"}] * 2,
        job_skills=[
            {"id": link_id, "job_id": job_id, "skill_id": "s"}
            for link_id in link_ids
            for job_id in (key, None)
        ],
    )
    assert_same_rows(
        rekey_jobs(spark, source, target), [(key, key, None, 1, [min(link_ids)])]
    )
    assert_same_rows(
        read_table(spark, target, "job_skills"),
        [(min(link_ids), job_id, "s") for job_id in (key, None)],
    )


def test_star_schema_refresh_limits_shuffle_bytes_per_link(
    spark, stored_model, shuffled_bytes
):
    facts_df = star.refresh_star_schema(spark, stored_model)
    assert [fact.skills for fact in facts_df.collect()] == [sorted(SKILLS)] * 2 * JOBS
    assert shuffled_bytes() / LINK_COUNT < 400


def test_star_schema_refresh_limits_rows_read_per_link(spark, stored_model, rows_read):
    assert len(star.refresh_star_schema(spark, stored_model).collect()) == 2 * JOBS
    assert rows_read() / LINK_COUNT < 25
