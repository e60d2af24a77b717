"""Audit reports on data quality issues in a staged delivery and the data that loading it would discard."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    min_by,
    size,
    struct,
    to_json,
    try_divide,
    when,
    zeroifnull,
)

from jobmart.functions.aggregates import most_frequent, count_label
from jobmart.functions.keys import job_id, row_hash
from jobmart.functions.nested import flatten_groups, json_groups
from jobmart.functions.text import clean_items
from jobmart.operators.checks import FAIL, INFO, PASS
from jobmart.operators.combine import union_with_label
from jobmart.operators.dedup import first_per_key
from jobmart.operators.intermediate import materialize, repartition_small_input
from jobmart.operators.joins import join_dimension, with_group_aggregates
from jobmart.plans.model import deduplicate_postings
from jobmart.schemas import POSTING_COLUMNS, SALARY_COLUMNS
from jobmart.sources.warehouse import read_table, read_tables

_CATEGORY_COLUMNS = (
    "job_title_short",
    "job_via",
    "job_schedule_type",
    "search_location",
    "salary_rate",
)


def dropped_postings_audit(spark: SparkSession, source: str) -> DataFrame:
    """List every staged row dropped by deduplication, with the surviving row and the number of skills lost.

    ``kind`` is ``exact`` for an exact duplicate, ``changed`` for another version of the same posting, and
    ``collision`` for a different title or company that concatenates to the same key string.
    """
    content_columns = [
        to_json(name) if name == "job_skills" else name for name in POSTING_COLUMNS
    ]
    comparison_fields = struct(
        row_hash("job_title", "company_name").alias("names"),
        row_hash(*content_columns).alias("content"),
        "job_skills",
    )
    staged = read_table(spark, source, "staging_jobs").select(
        job_id().alias("job_id"), "src_ord", comparison_fields.alias("own")
    )
    survivors = first_per_key(staged, ["job_id"], ["src_ord"]).toDF(
        "job_id", "winner_src_ord", "winner"
    )
    duplicates = join_dimension(
        staged, survivors, "job_id", "inner", spread_by="src_ord"
    ).where("src_ord != winner_src_ord")

    duplicate = col("own")
    survivor = col("winner")
    kind = (
        when(duplicate["names"] != survivor["names"], "collision")
        .when(duplicate["content"] == survivor["content"], "exact")
        .otherwise("changed")
    )
    lost_skills = array_except(
        clean_items(duplicate["job_skills"]), clean_items(survivor["job_skills"])
    )
    return duplicates.select(
        "src_ord",
        "job_id",
        "winner_src_ord",
        kind.alias("kind"),
        size(lost_skills).cast("bigint").alias("lost_skills"),
    )


def location_country_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find staged locations with multiple countries, and count the rows that storing just one would misassign."""
    staging = read_table(spark, source, "staging_jobs")
    pair_counts = (
        staging.select("job_location", "job_country")
        .dropna()
        .groupBy("job_location", "job_country")
        .count()
    )
    per_location = pair_counts.groupBy("job_location").agg(
        count("*").alias("country_count"),
        F.sum("count").alias("row_count"),
        F.min("job_country").alias("least_country"),
        most_frequent("job_country").alias("commonest_country"),
        (F.sum("count") - min_by("count", "job_country")).alias("misplaced_rows"),
    )
    return per_location.where("country_count > 1")


def skill_group_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Find skills that appear in a staged row's skill list or its category dictionary, but not in both."""
    staging = repartition_small_input(read_table(spark, source, "staging_jobs"))
    skill_sets = staging.select(
        "src_ord",
        clean_items("job_skills").alias("list"),
        clean_items(flatten_groups(json_groups(staging.job_type_skills))).alias(
            "groups"
        ),
    )

    def diff_skills(left: str, right: str) -> Column:
        return struct(
            lit(left).alias("found_in"), array_except(left, right).alias("skills")
        )

    differences = skill_sets.select(
        "src_ord",
        inline(array(diff_skills("list", "groups"), diff_skills("groups", "list"))),
    )
    return differences.select("src_ord", explode("skills").alias("skill"), "found_in")


def salary_rate_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find staged rows whose ``salary_rate`` is inconsistent with their salary amounts.

    Amounts are either yearly or hourly, so an amount with any other rate is reported as ``other_unit``.
    """
    rate, (yearly, hourly) = col("salary_rate"), map(col, SALARY_COLUMNS)
    has_amount = coalesce(yearly, hourly).isNotNull()
    problem = (
        when(rate.isNotNull() & ~has_amount, "no_amount")
        .when(rate.isNull() & has_amount, "no_rate")
        .when(
            has_amount
            & when(rate == "year", yearly).when(rate == "hour", hourly).isNull(),
            "other_unit",
        )
    )
    conflicts = read_table(spark, source, "staging_jobs").where(problem.isNotNull())
    return conflicts.select("src_ord", rate, yearly, hourly, problem.alias("problem"))


def delivery_drift(spark: SparkSession, source: str, max_points: int = 10) -> DataFrame:
    """Detect drift in a delivery's distribution of roles, job boards and countries, to catch a broken scraper.

    ``share_change`` is a value's share of the delivered postings minus its share of the stored ones. A value
    fails if the absolute change exceeds ``max_points`` percentage points, so frequent values fail for an empty
    delivery. If no postings are stored, there is no baseline and the status is ``INFO``.
    """
    staging, jobs = read_tables(spark, source, "staging_jobs", "jobs")
    sides = {"stored": jobs, "delivered": deduplicate_postings(staging)}
    unpivoted = union_with_label(sides, "side").unpivot(
        "side", _CATEGORY_COLUMNS, "column_name", "value"
    )
    count_exprs = [
        count_label("side", side).alias(f"{side}_postings") for side in sides
    ]
    counts = materialize(unpivoted.groupBy("column_name", "value").agg(*count_exprs))

    total_exprs = [F.sum(f"{side}_postings").alias(f"{side}_total") for side in sides]
    stored_share, delivered_share = (
        try_divide(f"{side}_postings", f"{side}_total") for side in sides
    )
    with_totals = with_group_aggregates(counts, "column_name", "value", *total_exprs)
    change = zeroifnull(delivered_share) - stored_share
    status = (
        when(change.isNull(), INFO)
        .when(F.round(100 * F.abs(change), 9) > max_points, FAIL)
        .otherwise(PASS)
    )
    return with_totals.select(
        *counts.columns, change.alias("share_change"), status.alias("status")
    )
