"""Tests for the data that load jobs persist after a first run, a rerun and an interrupted run."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from jobmart.analytics.spellings import unify_skill_spellings
from jobmart.cross_checks import render_cross_check_queries
from jobmart.plans import audits, exports, loads, marts, normalize
from jobmart.plans.full_run import load_and_test
from jobmart.plans.repair import repair_model
from jobmart.schemas import JOB_COLUMNS, MODEL_TABLES, POSTING_COLUMNS
from jobmart.sources.warehouse import Warehouse, read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    md5,
    collect_sorted_rows,
    read_warehouse_rows,
    read_table_rows,
    write_tables,
)

SQL = render_cross_check_queries()


def list_data_files(spark, root: str, table: str) -> list[Path]:
    (folder,) = Warehouse(spark, root).files(table).folders
    return sorted(Path(folder.removeprefix("file:")).rglob("part-*"))


def list_exported_files(root: str, name: str) -> list[Path]:
    """List an export's part files via its CURRENT pointer, as an external consumer would."""
    return sorted(
        Path(root, name, Path(root, name, "CURRENT").read_text().strip()).glob("part-*")
    )


def test_normalize_replaces_all_five_tables_atomically(
    spark, awkward, empty, target, stopped_before_commit
):
    normalize.normalize_3nf(spark, awkward, target)
    with stopped_before_commit(1):
        normalize.normalize_3nf(spark, empty, target)
    for name in MODEL_TABLES:
        assert_matches_sql(
            read_table(spark, target, name), awkward, SQL[f"model_{name}"]
        )

    normalize.normalize_3nf(spark, empty, target)
    for name in MODEL_TABLES:
        assert_matches_sql(read_table(spark, target, name), empty, SQL[f"model_{name}"])


def test_load_interrupted_between_tables_resumes_without_duplicates(
    spark, awkward, tmp_path, target, stopped_before_commit
):
    baseline_target = str(tmp_path / "undisturbed")
    loads.load_3nf_if_absent(spark, awkward, baseline_target)
    expected = read_warehouse_rows(spark, baseline_target, MODEL_TABLES)
    before = read_warehouse_rows(spark, awkward, MODEL_TABLES)

    with stopped_before_commit(5):
        loads.load_3nf_if_absent(spark, awkward, target)
    unchanged_child_tables = {name: before[name] for name in ("jobs", "job_skills")}
    assert (
        read_warehouse_rows(spark, target, MODEL_TABLES)
        == expected | unchanged_child_tables
    )

    loads.load_3nf_if_absent(spark, awkward, target)
    assert loads.load_3nf_if_absent(spark, awkward, target).where("is_new").isEmpty()
    assert read_warehouse_rows(spark, target, MODEL_TABLES) == expected
    assert read_warehouse_rows(spark, awkward, MODEL_TABLES) == before


@pytest.mark.parametrize("job", [loads.load_3nf_if_absent, repair_model])
def test_target_does_not_reference_source_files(spark, awkward, target, job):
    job(spark, awkward, target)
    warehouse = Warehouse(spark, target)
    assert all(
        target in folder
        for name in MODEL_TABLES
        for folder in warehouse.files(name).folders
    )


def test_upsert_is_atomic_and_idempotent(spark, awkward, target, stopped_before_commit):
    Warehouse(spark, target).adopt(Warehouse(spark, awkward), ["jobs"])
    with stopped_before_commit(1):
        loads.upsert_jobs(spark, awkward, target)
    assert read_warehouse_rows(spark, target, ["jobs"]) == read_warehouse_rows(
        spark, awkward, ["jobs"]
    )

    merged = collect_sorted_rows(
        loads.upsert_jobs(spark, awkward, target).select(*JOB_COLUMNS)
    )
    outcomes = loads.upsert_jobs(spark, awkward, target).select("outcome").distinct()
    assert collect_sorted_rows(outcomes) == [("kept",), ("unchanged",)]
    assert collect_sorted_rows(read_table(spark, target, "jobs")) == merged


def test_sync_job_skills_persists_changes_and_is_idempotent(spark, awkward, target):
    changed = set(
        collect_sorted_rows(
            loads.sync_job_skills(spark, awkward, target).drop("outcome")
        )
    )
    assert loads.sync_job_skills(spark, awkward, target).isEmpty()
    before = set(collect_sorted_rows(read_table(spark, awkward, "job_skills")))
    assert_same_rows(read_table(spark, target, "job_skills"), before ^ changed)


def test_append_writes_only_to_month_partitions_with_new_jobs(
    spark, awkward, tmp_path, target
):
    staged = read_table_rows(awkward, "staging_jobs")
    undated_source = write_tables(
        tmp_path / "undated",
        staging_jobs=[row for row in staged if not row["job_posted_date"]],
    )
    loads.append_jobs_by_month(
        spark,
        write_tables(tmp_path / "first", jobs=read_table_rows(awkward, "jobs")),
        target,
    )
    mtimes_before = {
        file: file.stat().st_mtime_ns
        for file in list_data_files(spark, target, loads.MONTHLY_JOBS_TABLE)
    }

    loads.append_jobs_by_month(spark, undated_source, target)
    mtimes_after = {
        file: file.stat().st_mtime_ns
        for file in list_data_files(spark, target, loads.MONTHLY_JOBS_TABLE)
    }
    assert mtimes_before.items() < mtimes_after.items()
    assert {
        file.parent.name for file in mtimes_after.keys() - mtimes_before.keys()
    } == {"posted_month=unknown"}
    assert (
        loads.append_jobs_by_month(spark, undated_source, target)
        .where("rows_added > 0")
        .isEmpty()
    )


def test_append_does_not_commit_stale_task_output_from_killed_run(
    spark, awkward, tmp_path, target
):
    loads.append_jobs_by_month(
        spark,
        write_tables(tmp_path / "first", jobs=read_table_rows(awkward, "jobs")),
        target,
    )
    file = list_data_files(spark, target, loads.MONTHLY_JOBS_TABLE)[0]
    # Simulate output left by a run that was killed after one of its tasks had finished.
    stale_file = (
        file.parents[1]
        / "_temporary/0/task_1_0000_m_000000"
        / file.parent.name
        / "part-killed.parquet"
    )
    stale_file.parent.mkdir(parents=True)
    stale_file.write_bytes(file.read_bytes())
    assert_matches_sql(
        loads.append_jobs_by_month(spark, awkward, target),
        awkward,
        SQL["append_jobs_by_month"],
    )


def test_repair_model_preserves_all_jobs_and_leaves_no_orphan_keys(
    spark, awkward, target
):
    repair_model(spark, awkward, target)
    before, after = (
        read_table(spark, root, "jobs").drop("company_id", "location_id")
        for root in (awkward, target)
    )
    assert collect_sorted_rows(after) == collect_sorted_rows(before)
    assert (
        audits.orphan_keys(spark, target).isEmpty()
        and not audits.orphan_keys(spark, awkward).isEmpty()
    )


def test_marts_are_registered_in_catalog_and_replaced_on_rerun(
    spark, sample, awkward, target
):
    for source in (sample, awkward):
        marts.publish_marts(spark, source, target)
        assert_matches_sql(spark.table("staging.stg_jobs"), source, SQL["stg_jobs"])
        assert_matches_sql(
            spark.table("marts.job_skills"), source, SQL["mart_job_skills"]
        )
    assert spark.catalog.getTable("staging.stg_jobs").tableType == "VIEW"


def test_export_file_name_order_matches_row_number_order(
    spark, sample, awkward, as_if_large, target
):
    for source in (sample, awkward):
        exports.sorted_postings_export(spark, source, target)
    parts = [
        pq.read_table(file) for file in list_exported_files(target, "sorted_postings")
    ]
    row_numbers = [row_no for part in parts for row_no in part["row_no"].to_pylist()]
    assert len(parts) > 1 and parts[0].column_names == [
        "src_ord",
        *POSTING_COLUMNS,
        "row_no",
    ]
    assert row_numbers == list(
        range(1, len(read_table_rows(awkward, "staging_jobs")) + 1)
    )


def test_export_writes_one_complete_json_document_per_line(spark, awkward, target):
    columns = exports.export_job_documents(spark, awkward, target).columns
    lines = [
        line
        for file in list_exported_files(target, "job_documents")
        for line in file.read_bytes().splitlines()
    ]
    assert [list(json.loads(line)) for line in lines] == [columns] * len(
        read_table_rows(awkward, "jobs")
    )
