"""Salary reports. Zero, negative and extreme salaries are not filtered out."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from jobmart.functions.aggregates import mean, safe_mean, total
from jobmart.functions.periods import month_label, month_start
from jobmart.operators.combine import union_with_label
from jobmart.operators.intermediate import materialize
from jobmart.operators.joins import join_dimension
from jobmart.operators.quantiles import (
    compute_medians,
    quantile_rank,
    get_values_at_ranks,
)
from jobmart.plans.model import deduplicate_locations, join_jobs
from jobmart.plans.star import flags_key
from jobmart.sources.warehouse import read_table, read_tables

_SALARY_COLUMNS = {"year": "salary_year_avg", "hour": "salary_hour_avg"}
# Tukey's fences: an outlier lies more than this many interquartile ranges outside the quartiles.
_IQR_MULTIPLIER = Decimal("1.5")


def salary_by_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Report mean, min and max yearly and hourly salary by company, location, country, month and flags.

    Jobs are pre-aggregated by id before names are joined, so even a large company is a single row in the join.
    """
    jobs, companies, locations = read_tables(
        spark, source, "jobs", "companies", "locations"
    )
    by_company = _aggregate_pay_subtotals(jobs, "company_id").join(
        companies, "company_id", "left"
    )
    by_location = _aggregate_pay_subtotals(jobs, "location_id").join(
        deduplicate_locations(locations), "location_id", "left"
    )
    by_month_and_flags = _aggregate_pay_subtotals(
        jobs, month_start("job_posted_date").alias("month"), flags_key().alias("flags")
    )
    subtotals_by_dimension = {
        "company": by_company.withColumn("member", col("company_name")),
        "location": by_location.withColumn("member", col("location_string")),
        "country": by_location.withColumn("member", col("country")),
        "month": by_month_and_flags.withColumn("member", month_label("month")),
        "flags": by_month_and_flags.withColumn("member", col("flags").cast("string")),
    }

    measures = [F.sum("postings").alias("postings")]
    for unit in _SALARY_COLUMNS:
        measures += [
            safe_mean(F.sum(f"total_{unit}"), F.sum(f"count_{unit}")).alias(
                f"avg_{unit}"
            ),
            F.min(f"min_{unit}").alias(f"min_{unit}"),
            F.max(f"max_{unit}").alias(f"max_{unit}"),
        ]
    return (
        union_with_label(subtotals_by_dimension, "dimension")
        .groupBy("dimension", "member")
        .agg(*measures)
    )


def remote_salary_premium(spark: SparkSession, source: str) -> DataFrame:
    """Compare the mean yearly salary of remote postings with that of all postings, overall and per role."""
    jobs = read_table(spark, source, "jobs")
    salaries = jobs.withColumn(
        "remote_salary", when(jobs.job_work_from_home, jobs.salary_year_avg)
    )
    means = mean("remote_salary").alias("remote_avg"), mean("salary_year_avg").alias(
        "overall_avg"
    )
    per_role = salaries.groupBy(lit("role").alias("scope"), "job_title_short").agg(
        *means
    )
    overall = salaries.agg(lit("all").alias("scope"), *means)
    combined = per_role.unionByName(overall, allowMissingColumns=True)
    return combined.withColumn("premium", col("remote_avg") - col("overall_avg"))


def skill_salaries(spark: SparkSession, source: str) -> DataFrame:
    """Report the posting count and the mean and exact median yearly salary for each skill."""
    jobs, job_skills, skills = read_tables(
        spark, source, "jobs", "job_skills", "skills"
    )
    links_with_salary = join_jobs(job_skills, jobs, "salary_year_avg")
    histogram = materialize(
        links_with_salary.groupBy("skill_id", "salary_year_avg").count()
    )
    salary = col("salary_year_avg")
    count = col("count")

    salary_count = F.sum(when(salary.isNotNull(), count))
    skill_stats = histogram.groupBy("skill_id").agg(
        F.sum(count).alias("postings"),
        salary_count.alias("salaried"),
        safe_mean(F.sum(salary * count), salary_count).alias("avg_salary"),
    )
    medians = compute_medians(
        histogram.where(salary.isNotNull()), "skill_id", "salary_year_avg"
    )
    skills_with_stats = skills.join(skill_stats, "skill_id", "left").join(
        medians, "skill_id", "left"
    )
    return skills_with_stats.fillna(0, ["postings", "salaried"]).select(
        "skill",
        "postings",
        "salaried",
        "avg_salary",
        col("median").alias("median_salary"),
    )


def salary_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Find yearly salary outliers using Tukey's fences on each role's exact quartiles."""
    salary = col("salary_year_avg")
    # Wrap the role in a struct to make the join null-safe.
    jobs_with_salary = (
        read_table(spark, source, "jobs")
        .where(salary.isNotNull())
        .withColumn("role", struct("job_title_short"))
    )
    quartile_ranks = {"q1": quantile_rank(1, 4), "q3": quantile_rank(3, 4)}
    quartiles = get_values_at_ranks(
        jobs_with_salary.groupBy("role", salary).count(),
        "role",
        "salary_year_avg",
        quartile_ranks,
    )

    fence_offset = (col("q3") - col("q1")) * lit(_IQR_MULTIPLIER)
    side = when(salary < col("q1") - fence_offset, "low").when(
        salary > col("q3") + fence_offset, "high"
    )
    jobs_with_quartiles = join_dimension(
        jobs_with_salary, materialize(quartiles), "role", "inner", spread_by="job_id"
    )
    return jobs_with_quartiles.where(side.isNotNull()).select(
        "job_id", "job_title_short", salary, "q1", "q3", side.alias("side")
    )


def _aggregate_pay_subtotals(jobs: DataFrame, *keys: Column | str) -> DataFrame:
    subtotals = [F.count("*").alias("postings")]
    for unit, salary_col in _SALARY_COLUMNS.items():
        subtotals += [
            total(salary_col).alias(f"total_{unit}"),
            F.count(salary_col).alias(f"count_{unit}"),
            F.min(salary_col).alias(f"min_{unit}"),
            F.max(salary_col).alias(f"max_{unit}"),
        ]
    return jobs.groupBy(*keys).agg(*subtotals)
