"""Posting volume reports by time period, country and company."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, explode, lit

from jobmart.functions.aggregates import most_frequent, mean
from jobmart.functions.periods import (
    to_day,
    month_label,
    month_start,
    quarter_label,
    year_label,
)
from jobmart.functions.text import create_string_map
from jobmart.operators.runs import sessionize_events
from jobmart.plans.model import join_skills, deduplicate_locations, join_jobs
from jobmart.plans.star import posting_date_range
from jobmart.sources.warehouse import read_table, read_tables

# A vacancy posted again within this interval counts as a repost rather than a new vacancy.
MAX_REPOST_GAP = timedelta(days=30)
_ROLLING_WINDOW_DAYS = (7, 28)


def postings_by_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Count postings by calendar period and country, with all subtotals, for dashboard drill-down.

    Jobs are pre-aggregated by location and month, so only those counts are joined and rolled up.
    """
    jobs, locations = read_tables(spark, source, "jobs", "locations")
    counts = jobs.groupBy(
        "location_id", month_start("job_posted_date").alias("month")
    ).agg(
        count("*").alias("postings"),
        count_if("job_work_from_home").alias("remote_postings"),
    )
    time_levels = create_string_map(
        all=lit(None),
        year=year_label("month"),
        quarter=quarter_label("month"),
        month=month_label("month"),
    )
    location_levels = create_string_map(all=lit(None), country=col("country"))
    return (
        counts.join(deduplicate_locations(locations), "location_id", "left")
        .select(
            "postings",
            "remote_postings",
            "month",
            explode(location_levels).alias("place_level", "country"),
        )
        .select("*", explode(time_levels).alias("time_level", "period"))
        .groupBy("time_level", "place_level", "period", "country")
        .agg(
            F.sum("postings").alias("postings"),
            F.sum("remote_postings").alias("remote_postings"),
        )
    )


def rolling_postings(spark: SparkSession, source: str) -> DataFrame:
    """Return zero-filled daily posting counts per role, with rolling 7-day and 28-day totals."""
    dated_jobs = read_table(spark, source, "jobs").where("job_posted_date IS NOT NULL")
    daily_counts = dated_jobs.groupBy(
        "job_title_short", to_day("job_posted_date").alias("posted_day")
    ).count()
    calendar_day = explode(dated_jobs.agg(posting_date_range()).scalar()).alias(
        "posted_day"
    )
    date_spine = (
        dated_jobs.select("job_title_short")
        .distinct()
        .select("*", calendar_day, lit(0).alias("count"))
    )
    series = (
        daily_counts.unionByName(date_spine)
        .groupBy("job_title_short", "posted_day")
        .agg(F.sum("count").alias("postings"))
    )

    # Each role has one row per calendar day, so window partitions do not grow with the number of jobs.
    role_window = Window.partitionBy("job_title_short").orderBy("posted_day")
    return series.withColumns(
        {
            f"postings_{days}d": F.sum("postings").over(
                role_window.rowsBetween(1 - days, 0)
            )
            for days in _ROLLING_WINDOW_DAYS
        }
    )


def company_hiring_profile(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each company's hiring: posting counts, date range, location count, mean salary and top skill."""
    companies, jobs, job_skills, skills = read_tables(
        spark, source, "companies", "jobs", "job_skills", "skills"
    )
    hiring_stats = jobs.groupBy("company_id").agg(
        count("*").alias("postings"),
        count_if("job_work_from_home").alias("remote_postings"),
        count_distinct("location_id").alias("location_count"),
        F.min("job_posted_date").alias("first_posted"),
        F.max("job_posted_date").alias("last_posted"),
        mean("salary_year_avg").alias("avg_salary"),
    )
    skill_counts = (
        join_jobs(join_skills(job_skills, skills), jobs, "company_id")
        .groupBy("company_id", "skill")
        .count()
    )
    top_skills = skill_counts.groupBy("company_id").agg(
        most_frequent("skill").alias("top_skill")
    )
    profiles = companies.join(hiring_stats, "company_id", "left").join(
        top_skills, "company_id", "left"
    )
    return profiles.fillna(0, ["postings", "remote_postings", "location_count"])


def repost_runs(spark: SparkSession, source: str) -> DataFrame:
    """Find reposted vacancies, which look distinct because the posting key includes the timestamp."""
    vacancy_keys = ["company_id", "job_title", "location_id"]
    jobs = read_table(spark, source, "jobs")
    complete_jobs = jobs.where(
        " AND ".join(
            f"{name} IS NOT NULL" for name in [*vacancy_keys, "job_posted_date"]
        )
    )
    sessions = sessionize_events(
        complete_jobs, vacancy_keys, "job_posted_date", "job_id", MAX_REPOST_GAP
    ).where("events > 1")
    return sessions.selectExpr(
        "first_id AS first_job_id",
        *vacancy_keys,
        "events AS postings",
        "first_time AS first_posted",
        "last_time AS last_posted",
    )
