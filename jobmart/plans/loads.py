"""Incremental loads that merge a staged batch into existing tables.

Each job modifies the tables in ``target``. A missing table is initialized from its counterpart in ``source``,
or created empty if there is none. Pass the same directory for both to load in place. Every job is idempotent:
rerunning it, even after an interruption, adds no duplicates.
"""

import logging
import secrets
from collections.abc import Callable, Mapping
from functools import partial
from operator import call

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, lit, unhex

from jobmart.functions.aggregates import count_label
from jobmart.functions.keys import composite_key, unpacked_key_sql
from jobmart.functions.periods import month_label
from jobmart.operators.combine import (
    find_new_rows,
    flag_new_rows,
    union_with_label,
    upsert,
)
from jobmart.operators.intermediate import materialize
from jobmart.plans import model
from jobmart.schemas import MODEL_TABLES, PRIMARY_KEYS, TABLE_SCHEMAS
from jobmart.session import run_concurrently
from jobmart.sources.warehouse import Files, Warehouse

log = logging.getLogger(__name__)

MONTHLY_JOBS_TABLE = "jobs_by_month"


def insert_new_rows(
    warehouse: Warehouse, incoming: Mapping[str, DataFrame]
) -> dict[str, Files]:
    """Insert incoming rows with new keys into the five tables, parent tables first; return the inserted files."""
    return _append_in_order(
        warehouse,
        warehouse.write_all(_find_new_rows_by_table(incoming, warehouse.read)),
    )


def load_new_rows(
    source_warehouse: Warehouse, warehouse: Warehouse
) -> dict[str, Files]:
    """Insert the source's staged rows with new keys, concurrently copying any missing tables from the source."""

    def write_new_rows() -> dict[str, Files]:
        return warehouse.write_all(_find_new_staged_rows(staging, existing))

    staging = source_warehouse.read("staging_jobs")
    existing = {
        name: warehouse.read_or_start_from(source_warehouse, name)
        for name in MODEL_TABLES
    }
    results = run_concurrently(
        warehouse.spark,
        call,
        [partial(warehouse.adopt, source_warehouse, MODEL_TABLES), write_new_rows],
    )
    warehouse.create_if_absent({name: TABLE_SCHEMAS[name] for name in MODEL_TABLES})
    return _append_in_order(warehouse, results[write_new_rows])


def load_3nf_if_absent(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge staging into the five tables, inserting only new keys; return a summary of every job after the load."""
    source_warehouse = Warehouse(spark, source)
    warehouse = Warehouse(spark, target)
    existing_jobs = warehouse.read_or_start_from(source_warehouse, "jobs").withColumn(
        "is_new", lit(False)
    )
    new_jobs = warehouse.load(
        load_new_rows(source_warehouse, warehouse)["jobs"]
    ).withColumn("is_new", lit(True))

    enriched = model.with_company_and_location(
        existing_jobs.unionByName(new_jobs),
        warehouse.read("companies"),
        warehouse.read("locations"),
    )
    links = model.join_skills(warehouse.read("job_skills"), warehouse.read("skills"))
    return model.with_link_counts(enriched, links, "skill_links").select(
        "job_id",
        "is_new",
        "job_via",
        "salary_year_avg",
        "company_name",
        "location_string",
        "skill_links",
    )


def upsert_jobs(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert staged postings into ``jobs``; return each job with its merge outcome."""
    postings, source_warehouse, warehouse = _prepare_load(spark, source, target)
    observation = Observation()
    metrics = [
        count_label("outcome", name).alias(name)
        for name in ("inserted", "updated", "unchanged", "kept")
    ]
    merged = upsert(
        warehouse.read_or_start_from(source_warehouse, "jobs"),
        model.jobs_of(postings),
        "job_id",
    )

    written = warehouse.write("jobs", merged.observe(observation, *metrics))
    warehouse.publish({"jobs": written.without_columns("outcome")})
    log.info("jobs per outcome: %s", observation.get)
    return warehouse.load(written)


def sync_job_skills(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Sync ``job_skills`` with the skill lists of the staged postings; return the inserted and deleted links."""
    postings, source_warehouse, warehouse = _prepare_load(spark, source, target)
    postings = materialize(postings.select("job_id", "job_skills"))
    existing = warehouse.read_or_start_from(source_warehouse, "job_skills")
    incoming = model.job_skills_of(postings)

    changes = {
        "inserted": find_new_rows(incoming, existing, "id"),
        "deleted": find_new_rows(model.join_jobs(existing, postings), incoming, "id"),
    }
    written = run_concurrently(
        spark, lambda outcome: warehouse.write("job_skills", changes[outcome]), changes
    )
    retained = warehouse.write(
        "job_skills", find_new_rows(existing, warehouse.load(written["deleted"]), "id")
    )
    warehouse.publish({"job_skills": retained.followed_by(written["inserted"])})

    changed = union_with_label(
        {outcome: warehouse.load(files) for outcome, files in written.items()},
        "outcome",
    )
    return changed.select(*existing.columns, "outcome")


def append_jobs_by_month(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append new jobs to the month-partitioned ``jobs_by_month``; return row counts per month before and after.

    The first run initializes the table from ``jobs``. Only partitions that gain rows get new files.
    """
    postings, source_warehouse, warehouse = _prepare_load(spark, source, target)
    if not warehouse.has(MONTHLY_JOBS_TABLE):
        jobs = _rebalance_by_month(source_warehouse.read("jobs"))
        warehouse.publish(
            {
                MONTHLY_JOBS_TABLE: warehouse.write(
                    MONTHLY_JOBS_TABLE, jobs, partition_by=["posted_month"]
                )
            }
        )

    # A DataFrame lists its files on creation, so this one remains a snapshot of the table before the append.
    before = warehouse.read(MONTHLY_JOBS_TABLE)
    (table_path,) = warehouse.files(MONTHLY_JOBS_TABLE).folders
    new_jobs = _rebalance_by_month(
        find_new_rows(model.jobs_of(postings), before, "job_id")
    )
    # With the default attempt ID, Spark would also commit task output left behind by a killed run.
    writer = new_jobs.write.option(
        "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
    )
    writer.parquet(table_path, mode="append", partitionBy="posted_month")

    snapshots = union_with_label(
        {"before": before, "after": warehouse.read(MONTHLY_JOBS_TABLE)}, "state"
    )
    rows_before = count_label("state", "before")
    rows_after = count_label("state", "after")
    return snapshots.groupBy("posted_month").agg(
        rows_before.alias("rows_before"),
        (rows_after - rows_before).alias("rows_added"),
        rows_after.alias("rows_after"),
    )


def _prepare_load(
    spark: SparkSession, source: str, target: str | None
) -> tuple[DataFrame, Warehouse, Warehouse]:
    """Return the batch's cleaned postings, the source warehouse and the target warehouse."""
    source_warehouse = Warehouse(spark, source)
    return (
        model.clean_postings(source_warehouse.read("staging_jobs")),
        source_warehouse,
        Warehouse(spark, target),
    )


def _find_new_rows_by_table(
    incoming: Mapping[str, DataFrame], read_existing: Callable[[str], DataFrame]
) -> dict[str, DataFrame]:
    return {
        name: model.unpack_keys(
            find_new_rows(
                model.pack_keys(df),
                model.pack_keys(read_existing(name)),
                PRIMARY_KEYS[name],
            )
        )
        for name, df in incoming.items()
    }


def _find_new_staged_rows(
    staging: DataFrame, existing: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return the rows that staging adds to each of the five tables.

    The join with existing jobs reuses the deduplication shuffle, and only the job ID and skill of a link are shuffled.
    Links are compared by their own key, since an existing job can gain links and a new job's links may already exist.
    """
    cleaned = model.clean_postings(staging).drop("job_type_skills")
    packed = materialize(
        model.pack_keys(flag_new_rows(cleaned, existing["jobs"], "job_id", "is_new"))
    )
    postings = model.unpack_keys(packed)
    link_id = unhex(composite_key(unpacked_key_sql("job_id"), "skill"))
    new_links = find_new_rows(
        model.explode_skills(packed),
        model.pack_keys(existing["job_skills"]),
        "id",
        link_id,
    )
    new_rows = {
        "jobs": model.jobs_of(postings.where("is_new")),
        "job_skills": model.build_job_skill_rows(model.unpack_keys(new_links)),
    }
    dimensions = {
        name: df
        for name, df in model.normalize(postings).items()
        if name not in new_rows
    }
    return _find_new_rows_by_table(dimensions, existing.get) | new_rows


def _append_in_order(
    warehouse: Warehouse, inserted: dict[str, Files]
) -> dict[str, Files]:
    for name in MODEL_TABLES:
        warehouse.append({name: inserted[name]})
    return inserted


def _rebalance_by_month(jobs: DataFrame) -> DataFrame:
    """Add ``posted_month`` and rebalance on it, so small months get one file and large ones span many tasks."""
    month = coalesce(month_label("job_posted_date"), lit("unknown"))
    return jobs.withColumn("posted_month", month).hint("rebalance", "posted_month")
