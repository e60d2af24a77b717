"""Look up a staged batch against the stored model to preview what it would add."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count,
    desc_nulls_last,
    explode,
    size,
    zeroifnull,
)

from jobmart.functions.text import strip_items
from jobmart.operators.dedup import first_per_key
from jobmart.operators.joins import join_dimension
from jobmart.sources.warehouse import read_table, read_tables


def lookup_dimension_keys(spark: SparkSession, source: str) -> DataFrame:
    """Look up each staged row's company and location keys by name; unmatched names get null."""
    staging, companies, locations = read_tables(
        spark, source, "staging_jobs", "companies", "locations"
    )
    company_ids = companies.groupBy("company_name").agg(
        F.min("company_id").alias("company_id")
    )
    location_ids = locations.groupBy(col("location_string").alias("job_location")).agg(
        F.min("location_id").alias("location_id"), count("*").alias("matches")
    )
    with_location = join_dimension(
        staging, location_ids, "job_location", spread_by="src_ord"
    )
    return join_dimension(
        with_location, company_ids, "company_name", spread_by="src_ord"
    ).select(
        "src_ord",
        "company_id",
        "location_id",
        zeroifnull("matches").alias("location_matches"),
    )


def lookup_skill_keys(spark: SparkSession, source: str) -> DataFrame:
    """Explode each staged row's distinct skills and look up their keys; unmatched skills get null."""
    staging, skills = read_tables(spark, source, "staging_jobs", "skills")
    skill_lists = staging.select("src_ord", strip_items("job_skills").alias("items"))
    # Count duplicates within each row's array to avoid shuffling all mentions.
    mention_count = (size("items") - size(array_remove("items", col("skill")))).cast(
        "bigint"
    )
    exploded = skill_lists.withColumn("skill", explode(array_distinct("items"))).where(
        "skill != ''"
    )

    skill_ids = skills.groupBy("skill").agg(F.min("skill_id").alias("skill_id"))
    joined = join_dimension(
        exploded.withColumn("mentions", mention_count),
        skill_ids,
        "skill",
        spread_by="src_ord",
    )
    return joined.select("src_ord", "skill", "mentions", "skill_id")


def latest_posting_per_company(spark: SparkSession, source: str) -> DataFrame:
    """Return each company's latest staged posting; null dates sort last and the lowest ``src_ord`` breaks ties."""
    with_company = read_table(spark, source, "staging_jobs").where(
        "company_name IS NOT NULL"
    )
    latest = first_per_key(
        with_company, ["company_name"], [desc_nulls_last("job_posted_date"), "src_ord"]
    )
    return latest.select(
        "company_name", "src_ord", "job_title", "job_location", "job_posted_date"
    )
