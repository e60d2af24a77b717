"""Jobs that rebuild the normalized tables from staging, all together or one at a time."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from jobmart.operators.intermediate import materialize, repartition_small_input
from jobmart.plans import model
from jobmart.plans.marts import publish_postings_view
from jobmart.plans.suites import publish_if_keys_hold
from jobmart.schemas import FOREIGN_KEYS, PRIMARY_KEYS
from jobmart.sources.warehouse import Warehouse, read_table


def replace_model(warehouse: Warehouse, staging: DataFrame) -> DataFrame:
    """Replace the five tables together if their key constraints hold; return the cleaned postings used as input."""
    postings = materialize(model.clean_postings(staging).drop("job_type_skills"))
    publish_if_keys_hold(
        warehouse,
        warehouse.write_all(model.normalize(postings)),
        PRIMARY_KEYS,
        FOREIGN_KEYS,
    )
    return postings


def normalize_3nf(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild all five normalized tables from staging, and return them denormalized into postings."""
    warehouse = Warehouse(spark, target)
    replace_model(warehouse, read_table(spark, source, "staging_jobs"))
    return read_stored_postings(warehouse)


def read_stored_postings(warehouse: Warehouse) -> DataFrame:
    """Read every stored job with its keys, company, location and skills."""
    return model.denormalize(warehouse.read).select(
        "job_id",
        "job_title",
        "job_posted_date",
        "company_id",
        "company_name",
        "location_id",
        "location_string",
        "country",
        "skills",
    )


def normalize_keep_copies(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Normalize staging without deduplicating postings, preserving the location and skills of every duplicate.

    Returns each ``job_id`` with its row count, its distinct location count and the union of its skills.
    """
    postings = model.with_job_id(
        repartition_small_input(read_table(spark, source, "staging_jobs"))
    )
    tables = model.normalize(postings) | {
        "job_skills": model.build_job_skill_rows(
            model.explode_skills(postings).distinct()
        )
    }
    warehouse = Warehouse(spark, target)
    warehouse.publish(warehouse.write_all(tables))

    by_job_id = warehouse.read("jobs").groupBy("job_id")
    jobs = by_job_id.agg(
        count("*").alias("copies"),
        count_distinct("location_id").alias("location_count"),
    )
    return model.with_skill_lists(
        jobs, model.join_skills(warehouse.read("job_skills"), warehouse.read("skills"))
    )


def stg_jobs(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Key and deduplicate staging, default its flags, and publish the result as the view ``staging.stg_jobs``."""
    source_warehouse = Warehouse(spark, source)
    publish_postings_view(source_warehouse, Warehouse(spark, target))
    return model.clean_postings(source_warehouse.read("staging_jobs"))


def model_companies(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild ``companies`` from the distinct company names of the deduplicated postings."""
    return _rebuild_table(spark, source, target, "companies", model.companies_of)


def model_locations(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild ``locations`` with a valid primary key: one row per location string."""
    return _rebuild_table(spark, source, target, "locations", model.locations_of)


def model_skills(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild ``skills`` from the distinct stripped, non-empty skills of the deduplicated postings."""
    return _rebuild_table(spark, source, target, "skills", model.skills_of)


def model_jobs(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild ``jobs``, with null foreign keys where the company or location is missing."""
    return _rebuild_table(spark, source, target, "jobs", model.jobs_of)


def model_job_skills(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild ``job_skills``, the many-to-many bridge table between postings and skills."""
    return _rebuild_table(spark, source, target, "job_skills", model.job_skills_of)


def _rebuild_table(
    spark: SparkSession,
    source: str,
    target: str | None,
    table_name: str,
    build: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    postings = model.clean_postings(read_table(spark, source, "staging_jobs"))
    return Warehouse(spark, target).replace(table_name, build(postings))
