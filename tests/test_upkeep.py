"""Test rekeying and archiving on small datasets with hand-computed expected results."""

from datetime import datetime

import pytest

from jobmart.errors import ConfigurationError
from jobmart.plans.archive import archive_old_jobs
from jobmart.plans.repair import KEY_CHANGES_TABLE, rekey_jobs
from jobmart.schemas import MODEL_TABLES
from jobmart.sources.warehouse import read_table
from tests.support import (
    assert_same_rows,
    md5,
    collect_sorted_rows,
    read_warehouse_rows,
    write_tables,
)


def links(*rows: tuple[str, str, str]) -> list[dict]:
    return [dict(zip(("id", "job_id", "skill_id"), row, strict=True)) for row in rows]


def test_rekey_updates_job_ids_atomically_and_cascades_to_links(
    spark, tmp_path, stopped_before_commit
):
    key_a, key_b, key_c = (md5(f"{title}||||") for title in "abc")
    jobs = [
        (key_a, "a", None),
        ("1", "a", None),
        ("3", "b", None),
        ("2", "b", None),
        (key_b, "c", None),
        ("4", "a", "unknown"),
    ]
    root = write_tables(
        tmp_path,
        jobs=[
            {
                "job_id": key,
                "job_title": title,
                "company_id": company_id,
                "job_via": key,
            }
            for key, title, company_id in jobs
        ],
        skills=[{"skill_id": "s", "skill": "sql"}],
        job_skills=links(
            *[
                ("z", key_a, "s"),
                ("y", "1", "s"),
                ("x", "3", "s"),
                ("w", "3", "gone"),
                ("v", "2", "gone"),
            ],
            *[("u", key_b, "s"), ("t", "absent", "s")],
        ),
    )
    with stopped_before_commit(1):
        rekey_jobs(spark, root, root)
    expected = [
        (key_a, key_a, key_a, 2, ["z"]),
        (key_b, "2", "2", 2, [md5(f"{key_b}||sql"), "v"]),
        (key_c, key_b, key_b, 1, [md5(f"{key_c}||sql")]),
        ("4", "4", "4", 1, []),
    ]
    assert_same_rows(rekey_jobs(spark, root, root), expected)
    assert ("t", "absent", "s") in collect_sorted_rows(
        read_table(spark, root, "job_skills")
    )

    snapshot = read_warehouse_rows(
        spark, root, ["jobs", "job_skills", KEY_CHANGES_TABLE]
    )
    assert set(snapshot[KEY_CHANGES_TABLE]) == {
        ("1", key_a),
        ("2", key_b),
        ("3", key_b),
        (key_b, key_c),
    }
    assert (
        rekey_jobs(spark, root, root)
        .where("job_id != old_job_id OR source_jobs > 1")
        .isEmpty()
    )
    assert read_warehouse_rows(spark, root, snapshot) == snapshot


@pytest.mark.parametrize(
    ("job_ids", "rekeyed", "merged"),
    [
        ([md5("a||||")] * 2 + ["1"], 1, 2),
        ([md5("a||||")], 0, 0),
        (["1", None, None], 3, 1),
        ([], 0, 0),
    ],
)
def test_rekey_logs_merge_counts_including_duplicate_and_null_keys(
    spark, tmp_path, as_if_large, caplog, job_ids, rekeyed, merged
):
    caplog.set_level("INFO", "jobmart.plans.repair")
    rekey_jobs(
        spark,
        write_tables(
            tmp_path, jobs=[{"job_id": key, "job_title": "a"} for key in job_ids]
        ),
    )
    assert f"rekeyed {rekeyed} jobs, merged {merged}, and left 0" in caplog.text


def test_archive_moves_old_jobs_and_related_rows_without_data_loss(
    spark, tmp_path, target, stopped_before_commit
):
    jobs = [
        ("old", datetime(2023, 6, 30, 23, 59, 59, 999_999), "shared", "place"),
        ("new", datetime(2023, 7, 1), "shared", None),
        ("undated", None, None, None),
    ]
    source = write_tables(
        tmp_path / "model",
        jobs=[
            dict(
                zip(
                    ("job_id", "job_posted_date", "company_id", "location_id"),
                    job,
                    strict=True,
                )
            )
            for job in jobs
        ],
        companies=[
            {"company_id": name, "company_name": name} for name in ("shared", "idle")
        ],
        locations=[
            {"location_id": "place", "location_string": "P", "country": country}
            for country in ("X", None)
        ],
        skills=[{"skill_id": name, "skill": name} for name in ("dying", "living")],
        job_skills=links(
            ("1", "old", "dying"), ("2", "old", "living"), ("3", "absent", "living")
        ),
    )
    archive_root = str(tmp_path / "archive")
    with stopped_before_commit(2):
        archive_old_jobs(spark, source, target, archive_root)
    expected = [
        ("jobs", "old", 1, 0),
        ("job_skills", "1", 1, 0),
        ("job_skills", "2", 1, 0),
        ("locations", "place", 2, 0),
    ]
    expected += [("skills", "dying", 1, 0), ("skills", "living", 1, 1)]
    assert_same_rows(
        archive_old_jobs(spark, source, target, archive_root),
        [*expected, ("companies", "shared", 1, 1)],
    )

    later_cutoff_df = archive_old_jobs(
        spark, source, target, archive_root, datetime(2024, 1, 1)
    )
    assert_same_rows(
        later_cutoff_df,
        [*expected, ("companies", "shared", 1, 0), ("jobs", "new", 1, 0)],
    )
    before, live, archived = (
        read_warehouse_rows(spark, root, MODEL_TABLES)
        for root in (source, target, archive_root)
    )
    assert all(
        {*live[name], *archived[name]} == set(before[name]) for name in MODEL_TABLES
    )


def test_archive_path_cannot_be_unset_or_equal_to_target(spark, awkward, target):
    for archive_root in (None, target):
        with pytest.raises(ConfigurationError):
            archive_old_jobs(spark, awkward, target, archive_root)


@pytest.mark.parametrize("job", [rekey_jobs, archive_old_jobs])
def test_empty_model_returns_empty_result(spark, empty, job):
    assert job(spark, empty).isEmpty()
