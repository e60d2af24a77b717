"""Audit reports on the stored tables, for tracing a failed check to the offending keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    md5,
    when,
)

from jobmart.functions.keys import job_id
from jobmart.operators.checks import FAIL, PASS
from jobmart.operators.combine import union_with_label
from jobmart.operators.dedup import count_by_key, find_orphan_keys
from jobmart.operators.joins import join_dimension
from jobmart.operators.numbering import top_n_rows
from jobmart.plans.model import pack_keys, unpack_keys
from jobmart.schemas import FOREIGN_KEYS, PRIMARY_KEYS
from jobmart.sources.warehouse import Warehouse, read_tables

# The column shown next to the key in each table's preview.
_PREVIEW_DETAILS = {
    "staging_jobs": "job_title",
    "companies": "company_name",
    "locations": "country",
    "skills": "skill",
    "jobs": "job_title",
    "job_skills": "skill_id",
}


def preview_tables(spark: SparkSession, source: str, limit: int = 5) -> DataFrame:
    """Return the first rows of staging and of each normalized table, ordered deterministically by key."""
    warehouse = Warehouse(spark, source)

    def preview(table: DataFrame, detail_col: str) -> DataFrame:
        projected = table.select(table[0].alias("key"), col(detail_col).alias("detail"))
        first_rows = top_n_rows(
            projected,
            [isnull("key"), col("key"), isnull("detail"), col("detail")],
            limit,
            "row_no",
        )
        return first_rows.select(
            "row_no", col("key").cast("string").alias("row_key"), "detail"
        )

    previews = {
        name: preview(warehouse.read(name), detail_col)
        for name, detail_col in _PREVIEW_DETAILS.items()
    }
    return union_with_label(previews, "table_name")


def check_primary_keys(spark: SparkSession, source: str) -> DataFrame:
    """Check that the primary keys of all five tables are unique and non-null, and report the supporting counts."""
    warehouse = Warehouse(spark, source)
    counts = {
        name: warehouse.read(name).agg(
            lit(key).alias("key_column"),
            count("*").alias("row_count"),
            count_if(isnull(key)).alias("null_keys"),
            count_distinct(key).alias("distinct_keys"),
        )
        for name, key in PRIMARY_KEYS.items()
    }
    status = when(col("row_count") == col("distinct_keys"), PASS).otherwise(FAIL)
    return union_with_label(counts, "table_name").withColumn("status", status)


def repeated_keys(spark: SparkSession, source: str) -> DataFrame:
    """List duplicate location IDs and duplicate staged posting keys."""
    locations, staging = read_tables(spark, source, "locations", "staging_jobs")
    counts = {
        "locations": count_by_key(locations, "location_id"),
        "staging_jobs": count_by_key(staging, job_id()),
    }
    return union_with_label(counts, "table_name").where(
        "key_value IS NOT NULL AND occurrences > 1"
    )


def orphan_keys(spark: SparkSession, source: str) -> DataFrame:
    """List foreign key values that have no parent row, across all four relationships in the model."""
    warehouse = Warehouse(spark, source)
    orphans = {
        str(key): find_orphan_keys(
            warehouse.read(key.child), {key.column: warehouse.read(key.parent)}
        ).toDF("key", "rows")
        for key in FOREIGN_KEYS
    }
    return union_with_label(orphans, "relationship").toDF(
        "relationship", "missing_key", "child_rows"
    )


def verify_job_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find stored jobs whose key differs from the recomputed key. A load would insert these again as duplicates."""
    return find_mismatched_job_keys(*read_tables(spark, source, "jobs", "companies"))


def find_mismatched_job_keys(jobs: DataFrame, companies: DataFrame) -> DataFrame:
    """Return jobs whose key differs from ``expected_job_id``, which is null if the company is unknown."""
    joined = unpack_keys(
        join_dimension(
            pack_keys(jobs), pack_keys(companies), "company_id", spread_by="job_id"
        )
    )
    has_no_company = isnull("company_id") | (col("company_id") == md5(lit("")))
    joined = joined.withColumn(
        "company_name", when(has_no_company, "").otherwise(col("company_name"))
    )

    recomputed = joined.select(
        "job_id", when(isnotnull("company_name"), job_id()).alias("expected_job_id")
    )
    problem = when(isnull("expected_job_id"), "unknown_company").otherwise("mismatch")
    mismatched = recomputed.where("job_id IS DISTINCT FROM expected_job_id")
    return mismatched.select("job_id", problem.alias("problem"), "expected_job_id")
