"""Tests for ingesting CSV files into staging."""

import logging
from collections import Counter

import pytest

from jobmart.analytics.skills import top_skills
from jobmart.errors import MissingInputError
from jobmart.plans import ingest
from jobmart.schemas import POSTING_COLUMNS, TABLE_SCHEMAS
from jobmart.sources.warehouse import Warehouse, read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    read_table_rows,
    write_csv,
    write_tables,
)


def test_ingest_csv_casts_types_and_preserves_source_order(spark, source, tmp_path):
    raw_rows = read_table_rows(source, "raw_postings")
    staging = ingest.ingest_csv(
        spark, write_csv(tmp_path / "postings.csv", raw_rows, POSTING_COLUMNS[::-1])
    )
    assert staging.schema == TABLE_SCHEMAS["staging_jobs"]
    assert_same_rows(
        staging,
        [
            (src_ord, *brute_force.typed_posting(row).values())
            for src_ord, row in enumerate(raw_rows, 1)
        ],
    )


def test_ingest_csv_uses_per_file_headers_and_orders_by_file_name(
    spark, tmp_path, target
):
    files = {
        "a.csv": "job_title,company_name\nfirst,Acme\n\nshort\n",
        "b [1] +%.csv": '\ufeffcompany_name,extra,job_title,job_title\r\nBirch,x,"two\r\nlines",again\n1,2,3,4,5\r\n',
        "c.csv": "",
        "d.csv": "job_title,company_name\nlast\\,N/A",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8", newline="")
    staging = ingest.ingest_csv(spark, str(tmp_path / "*.csv"), target).select(
        "src_ord", "job_title", "company_name"
    )
    expected = [
        (1, "first", "Acme"),
        (2, "short", None),
        (3, "two\r\nlines", "Birch"),
        (5, "last\\", None),
    ]
    assert collect_sorted_rows(staging) == expected
    quarantined = read_table(spark, target, "overlong_records").select(
        "file_name", "record_no", "fields"
    )
    assert collect_sorted_rows(quarantined) == [("b [1] +%.csv", 2, list("12345"))]


def test_ingest_csv_preserves_existing_src_ord(spark, tmp_path):
    path = write_csv(
        tmp_path / "ordered.csv",
        [{"src_ord": 70, "job_title": "a"}],
        ["src_ord", "job_title"],
    )
    assert collect_sorted_rows(
        ingest.ingest_csv(spark, path).select("src_ord", "job_title")
    ) == [(70, "a")]


def test_ingest_csv_overwrites_staging_unless_input_is_missing(
    spark, tmp_path, target, caplog
):
    caplog.set_level(logging.INFO, "jobmart")
    for title in ("old", "new"):
        ingest.ingest_csv(
            spark,
            write_csv(tmp_path / f"{title}.csv", [{"job_title": title}], ["job_title"]),
            target,
        )
    with pytest.raises(MissingInputError):
        ingest.ingest_csv(spark, str(tmp_path / "absent*.csv"), target)
    assert collect_sorted_rows(
        read_table(spark, target, "staging_jobs").select("job_title")
    ) == [("new",)]
    assert "read 1 rows and stored 1" in caplog.text


def test_strict_ingest_writes_valid_batch_and_rejects_entire_invalid_batch(
    spark, tmp_path, target
):
    valid_rows = [
        {
            "src_ord": 1,
            "job_posted_date": "01/02/2024",
            "salary_year_avg": "N/A",
            "job_work_from_home": "?",
        }
    ]
    assert ingest.ingest_staging_strict(
        spark, write_tables(tmp_path / "good", raw_postings=valid_rows), target
    ).isEmpty()

    mixed_rows = [{"src_ord": 2}, {"src_ord": 3, "salary_hour_avg": " 72k"}]
    parse_errors = ingest.ingest_staging_strict(
        spark, write_tables(tmp_path / "bad", raw_postings=mixed_rows), target
    )
    assert collect_sorted_rows(parse_errors) == [(3, "salary_hour_avg", " 72k")]
    assert collect_sorted_rows(
        read_table(spark, target, "staging_jobs").select("src_ord")
    ) == [(1,)]


def test_read_csv_files_quarantines_overlong_records(spark, source, target):
    records = list(
        brute_force.iter_csv_records(read_table_rows(source, "posting_files"))
    )
    valid_rows = [
        (file_id, record_no, *map(cells.get, POSTING_COLUMNS))
        for file_id, record_no, cells in records
        if cells
    ]
    assert_same_rows(ingest.read_csv_files(spark, source, target), valid_rows)
    quarantined = read_table(spark, target, "overlong_records").select(
        "file_id", "record_no"
    )
    assert_same_rows(
        quarantined,
        [(file_id, record_no) for file_id, record_no, cells in records if not cells],
    )


def test_open_schema_preserves_and_profiles_every_column(spark, source, target):
    files = read_table_rows(source, "posting_files")
    rows = [
        cells | brute_force.typed_posting(cells)
        for *_, cells in brute_force.iter_csv_records(files)
        if cells
    ]
    file_counts = Counter(
        name
        for file in files
        for name in set(brute_force.parse_csv_rows(file["content"])[0])
    )
    non_null_values = {
        name: [repr(row[name]) for row in rows if row.get(name) is not None]
        for name in file_counts
    }
    expected = [
        (name, file_counts[name], len(rows), len(values), len(set(values)))
        for name, values in non_null_values.items()
    ]

    assert_same_rows(ingest.ingest_open_schema(spark, source, target), expected)
    stored = Warehouse(spark, target).read_as_found("staging_jobs")
    assert len(stored.columns) == len(["src_ord", "file_id", "record_no", *file_counts])


def test_open_schema_handles_thousands_of_columns(spark, tmp_path):
    columns = [f"c{i}" for i in range(2_100)]
    files = [
        {"file_id": 1, "file_name": "wide.csv", "content": f"{','.join(columns)}\n" * 2}
    ]
    profile = ingest.ingest_open_schema(
        spark, write_tables(tmp_path, posting_files=files)
    )
    assert_same_rows(profile, [(name, 1, 1, 1, 1) for name in columns])


def test_quarantine_writes_every_row_exactly_once_and_unmodified(
    spark, awkward, target, caplog
):
    caplog.set_level(logging.INFO, "jobmart")
    ingest.quarantine_postings(spark, awkward, target)
    accepted, rejected = (
        read_table(spark, target, name)
        for name in ("accepted_postings", "quarantined_postings")
    )
    staged = read_table_rows(awkward, "staging_jobs")
    assert_same_rows(
        accepted.unionByName(rejected.drop("reasons")), [row.values() for row in staged]
    )
    assert (
        f"'no_date': {sum(row['job_posted_date'] is None for row in staged)}"
        in caplog.text
    )


def test_top_skills_counts_each_posting_once(spark, source):
    raw_rows = sorted(
        read_table_rows(source, "raw_postings"),
        key=lambda row: row["src_ord"],
        reverse=True,
    )
    deduplicated = {
        brute_force.posting_key(row): row
        for row in map(brute_force.typed_posting, raw_rows)
    }
    skill_counts = Counter(
        skill
        for row in deduplicated.values()
        for skill in set(row["job_skills"] or []) - {""}
    )
    top_ten = sorted(skill_counts.items(), key=lambda entry: (-entry[1], entry[0]))[:10]
    assert_same_rows(
        top_skills(spark, source),
        [(rank, *entry) for rank, entry in enumerate(top_ten, 1)],
    )
