"""End-to-end tests that staging data from any ingest job is usable by every downstream job."""

from collections import Counter

import pytest

from jobmart.cross_checks import render_cross_check_queries
from jobmart.plans import ingest, marts, normalize
from jobmart.plans.full_run import normalize_csv_folder
from jobmart.schemas import POSTING_COLUMNS
from jobmart.sources.warehouse import Warehouse
from jobmart.streaming.chain import stream_files_to_model
from jobmart.streaming.live_figures import stream_daily_postings
from jobmart.streaming.loading import stream_ingest_staging
from jobmart.streaming.runner import Pace
from tests import brute_force
from tests.support import (
    LandingZone,
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    read_table_rows,
    write_csv,
    write_tables,
)

SQL = render_cross_check_queries()


@pytest.fixture
def staged(awkward) -> list[dict]:
    """Return the records of the edge-case CSV files as typed rows, in source order."""
    records = sorted(
        brute_force.iter_csv_records(read_table_rows(awkward, "posting_files")),
        key=lambda record: record[:2],
    )
    return [
        {
            "src_ord": src_ord,
            "file_id": file_id,
            "record_no": record_no,
            **brute_force.typed_posting(cells),
        }
        for src_ord, (file_id, record_no, cells) in enumerate(records)
        if cells
    ]


@pytest.fixture
def staged_folder(staged, tmp_path) -> str:
    return write_tables(tmp_path / "staged", staging_jobs=staged)


def first_posting_per_key(staged: list[dict]) -> dict[str, dict]:
    return {brute_force.posting_key(row): row for row in reversed(staged)}


def test_open_schema_staging_can_be_normalized(spark, awkward, staged_folder, target):
    ingest.ingest_open_schema(spark, awkward, target)
    assert_matches_sql(
        normalize.normalize_3nf(spark, target), staged_folder, SQL["normalize_3nf"]
    )


def test_normalize_csv_folder_returns_jobs_with_lineage(
    spark, awkward, staged, staged_folder, tmp_path
):
    (folder := tmp_path / "files").mkdir()
    for file in read_table_rows(awkward, "posting_files"):
        (folder / f"{file['file_id']}.csv").write_bytes(file["content"].encode())
    jobs = normalize_csv_folder(spark, str(folder))
    lineage_columns = ["file_id", "record_no", "staged_records"]

    key_counts = Counter(map(brute_force.posting_key, staged))
    expected = [
        (key, row["file_id"], row["record_no"], key_counts[key])
        for key, row in first_posting_per_key(staged).items()
    ]
    assert_same_rows(jobs.select("job_id", *lineage_columns), expected)
    assert_matches_sql(jobs.drop(*lineage_columns), staged_folder, SQL["normalize_3nf"])


def test_chained_streams_recover_after_interruption(
    spark, awkward, staged, staged_folder, tmp_path, stopped_before_commit
):
    landing = LandingZone(tmp_path / "landing", awkward, "posting_files")
    target = str(tmp_path / "target")
    landing.deliver(0)
    stream_files_to_model(spark, landing.source, target)
    landing.deliver(1, 2)
    with stopped_before_commit(4):
        stream_files_to_model(spark, landing.source, target, Pace(files_per_batch=1))
    jobs = stream_files_to_model(spark, landing.source, target)

    daily_counts = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            run_sql(staged_folder, SQL["stream_daily_postings"])
        )
    }
    extra_columns = ["file_id", "record_no", "day_scraped_rows", "day_postings"]
    expected = [
        (
            key,
            row["file_id"],
            row["record_no"],
            *daily_counts[posted_at and posted_at.date(), row["job_country"]],
        )
        for key, row in first_posting_per_key(staged).items()
        for posted_at in [row["job_posted_date"]]
    ]
    assert_same_rows(jobs.select("job_id", *extra_columns), expected)
    assert_matches_sql(jobs.drop(*extra_columns), staged_folder, SQL["stream_load_3nf"])
    assert_matches_sql(
        normalize.normalize_3nf(spark, target), staged_folder, SQL["normalize_3nf"]
    )


def test_empty_input_produces_no_jobs(spark, empty, tmp_path):
    assert (
        stream_files_to_model(spark, empty).isEmpty()
        and normalize_csv_folder(spark, str(tmp_path)).isEmpty()
    )


def test_stream_counts_each_committed_load_exactly_once(
    spark, tmp_path, target, stopped_before_commit
):
    def ingest_titles(*titles: str) -> None:
        path = write_csv(
            tmp_path / "postings.csv",
            [{"job_title": title} for title in titles],
            ["job_title"],
        )
        ingest.ingest_csv(spark, path, target)

    ingest_titles("a", "a", "b")
    assert collect_sorted_rows(stream_daily_postings(spark, target, target)) == [
        (None, None, 3, 2)
    ]
    with stopped_before_commit(1):
        ingest_titles("never published")
    ingest_titles("b", "c")
    assert collect_sorted_rows(stream_daily_postings(spark, target, target)) == [
        (None, None, 5, 3)
    ]


def test_staging_view_reflects_every_load_type_in_its_own_warehouse(
    spark, tmp_path, target
):
    def write_posting_file(name: str, content: str) -> str:
        return write_tables(
            tmp_path / name,
            posting_files=[{"file_id": 1, "file_name": name, "content": content}],
        )

    def get_view_titles() -> list[str]:
        return sorted(
            row.job_title for row in spark.table("staging.stg_jobs").collect()
        )

    ingest.ingest_csv(
        spark, write_csv(tmp_path / "none.csv", [], ["job_title"]), target
    )
    normalize.stg_jobs(spark, target)
    assert get_view_titles() == []
    ingest.ingest_open_schema(
        spark, write_posting_file("open", "job_title,job_id\nopen,7"), target
    )
    ingest.ingest_csv(
        spark,
        write_csv(tmp_path / "other.csv", [{"job_title": "elsewhere"}], ["job_title"]),
    )
    assert get_view_titles() == ["open"]
    stream_ingest_staging(
        spark, write_posting_file("streamed", "job_title\nstreamed"), target
    )
    assert get_view_titles() == ["open", "streamed"]
    stored = (
        Warehouse(spark, target)
        .read_as_found("staging_jobs")
        .sort("src_ord")
        .select("job_title", "job_id")
    )
    assert list(map(tuple, stored.collect())) == [("open", "7"), ("streamed", None)]


def test_marts_keep_previous_data_until_rebuilt(spark, sample, awkward, tmp_path):
    raw_rows = read_table_rows(awkward, "raw_postings")
    typed_rows = [
        {"src_ord": src_ord, **brute_force.typed_posting(row)}
        for src_ord, row in enumerate(raw_rows)
    ]
    before = write_tables(
        tmp_path / "before",
        staging_jobs=[*typed_rows[:20], *read_table_rows(sample, "staging_jobs")[-50:]],
    )
    after = write_tables(tmp_path / "after", staging_jobs=typed_rows)
    old, new = (
        {
            row[1]: row[3:]
            for row in collect_sorted_rows(run_sql(root, SQL["publish_marts"]))
        }
        for root in (before, after)
    )
    phases = {
        "published": old,
        "reloaded": old | {"stg_jobs": new["stg_jobs"]},
        "rebuilt": new,
    }

    actual = collect_sorted_rows(
        marts.reload_under_marts(
            spark, before, write_csv(tmp_path / "new.csv", raw_rows, POSTING_COLUMNS)
        )
    )
    expected_counts = {
        (phase, name): phases[phase][name] for phase in phases for name in old
    }
    assert {row[:2]: row[2:4] for row in actual} == expected_counts
    n_new = len(
        first_posting_per_key(typed_rows).keys()
        - first_posting_per_key(read_table_rows(before, "staging_jobs")).keys()
    )
    new_key_counts = [row[4] for row in actual if row[1] in ("jobs", "stg_jobs")]
    assert new_key_counts == [0, 0, n_new, n_new, 0, n_new]


def test_reload_scans_each_object_version_once_and_counts_edge_case_rows(
    spark, tmp_path
):
    staged = [
        {"job_title": "a", "job_location": "x", "job_skills": ["s", " s", "", None]}
    ] * 2
    staged += [{"job_title": "b", "job_location": "x", "job_country": "y"}, {}]
    source = write_tables(
        tmp_path / "before", staging_jobs=[{"src_ord": 1, **row} for row in staged]
    )
    path = write_csv(
        tmp_path / "new.csv", [{"job_title": title} for title in "acc"], ["job_title"]
    )
    result = marts.reload_under_marts(spark, source, path)
    plan = result._jdf.queryExecution().sparkPlan().toString()

    old = {"stg_jobs": (3, 3, 0), "companies": (0, 0, 0), "locations": (2, 1, 0)}
    old |= {"skills": (3, 3, 0), "jobs": (3, 3, 0), "job_skills": (2, 2, 0)}
    new = dict.fromkeys(old, (0, 0, 0)) | {"stg_jobs": (2, 2, 1), "jobs": (2, 2, 1)}
    phases = {
        "published": old,
        "reloaded": old | {"stg_jobs": new["stg_jobs"]},
        "rebuilt": new,
    }
    assert collect_sorted_rows(result) == sorted(
        (phase, name, *phases[phase][name]) for phase in phases for name in old
    )
    assert plan.count("FileScan") == 2 * len(old) and "Window" not in plan


def test_reload_reports_stale_staging_view(spark, empty, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "follow_staging", lambda warehouse: None)
    path = write_csv(tmp_path / "new.csv", [{"job_title": "a"}], ["job_title"])
    view_report = marts.reload_under_marts(spark, empty, path).where(
        "object_name = 'stg_jobs'"
    )
    assert collect_sorted_rows(view_report.select("phase", "row_count")) == [
        ("published", 0),
        ("rebuilt", 1),
        ("reloaded", 0),
    ]
