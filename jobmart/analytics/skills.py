"""Skill demand reports. Orphaned links that reference a missing job or skill are ignored throughout."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_distinct,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    lag,
    lower,
    posexplode,
    size,
    when,
    zeroifnull,
)

from jobmart.functions.nested import json_groups
from jobmart.functions.periods import month_label, month_start
from jobmart.functions.text import clean_items
from jobmart.operators.combine import union_all
from jobmart.operators.dedup import top_n_per_key
from jobmart.operators.intermediate import materialize, repartition_small_input
from jobmart.operators.itemsets import (
    count_itemsets,
    find_frequent_itemsets,
    collect_item_sets,
    build_weighted_baskets,
)
from jobmart.operators.joins import join_dimension
from jobmart.operators.numbering import top_n_rows
from jobmart.plans.ingest import posting_cells, type_postings
from jobmart.plans.model import (
    join_skills,
    deduplicate_postings,
    join_jobs,
    with_link_counts,
)
from jobmart.sources.warehouse import read_table, read_tables

# A frequent itemset must meet both support thresholds: a fraction of the jobs with any skill, and a job count.
_MIN_SUPPORT = Fraction(5, 1000)
_MIN_SUPPORT_COUNT = 5
_MAX_ITEMSET_SIZE = 4


def top_skills(spark: SparkSession, source: str, limit: int = 10) -> DataFrame:
    """Return the most requested skills in the raw postings, after deduplicating the postings."""
    staged = type_postings(
        posting_cells(
            repartition_small_input(read_table(spark, source, "raw_postings")),
            "src_ord",
        )
    )
    exploded_skills = deduplicate_postings(staged).select(
        explode(array_distinct("job_skills")).alias("skill")
    )
    skill_counts = (
        exploded_skills.where("skill != ''")
        .groupBy("skill")
        .agg(count("*").alias("postings"))
    )
    return top_n_rows(
        skill_counts, [-col("postings"), col("skill")], limit, "skill_rank"
    )


def skill_category_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count staged postings and distinct skills for each category in ``job_type_skills``."""
    deduplicated = deduplicate_postings(read_table(spark, source, "staging_jobs"))
    categories = deduplicated.select(
        explode(json_groups(deduplicated.job_type_skills)).alias("category", "items")
    )
    exploded_skills = categories.select(
        "category", posexplode(clean_items("items")).alias("place", "skill")
    )
    # A category appears at most once per posting, so counting position 0 counts postings without a distinct.
    per_skill = exploded_skills.groupBy("category", "skill").agg(
        count_if(col("place") == 0).alias("postings")
    )
    return per_skill.groupBy("category").agg(
        F.sum("postings").alias("postings"), count("*").alias("distinct_skills")
    )


def skills_per_job(spark: SparkSession, source: str) -> DataFrame:
    """Count the skills required by each posting."""
    jobs, links = _read_jobs_and_skill_links(spark, source)
    return with_link_counts(jobs.select("job_id"), links, "skill_count")


def top_skills_by_role(spark: SparkSession, source: str, limit: int = 5) -> DataFrame:
    """Return the most requested skills per role, with the share of the role's postings that require each."""
    jobs, links = _read_jobs_and_skill_links(spark, source)
    by_role = join_jobs(links, jobs, "job_title_short").groupBy(
        "job_title_short", "skill"
    )
    skill_counts = by_role.agg(count("*").alias("postings"))
    ranked_skills = top_n_per_key(
        skill_counts,
        ["job_title_short"],
        [desc("postings"), "skill"],
        limit,
        "skill_rank",
    )
    role_totals = jobs.groupBy(col("job_title_short").alias("role")).agg(
        count("*").alias("role_jobs")
    )
    return ranked_skills.join(
        role_totals, col("job_title_short").eqNullSafe(col("role"))
    ).selectExpr(
        "job_title_short",
        "skill_rank",
        "skill",
        "postings",
        "postings / role_jobs AS share",
    )


def skill_monthly_trend(spark: SparkSession, source: str) -> DataFrame:
    """Report each skill's monthly posting count, share of postings and month-over-month growth."""
    jobs, links = _read_jobs_and_skill_links(spark, source)
    dated_jobs = jobs.where("job_posted_date IS NOT NULL").select(
        "job_id", month_start("job_posted_date").alias("month")
    )
    skill_counts = (
        join_jobs(links, dated_jobs, "month")
        .groupBy("skill", "month")
        .agg(count("*").alias("postings"))
    )
    monthly_totals = dated_jobs.groupBy("month").agg(count("*").alias("month_jobs"))

    skill_window = Window.partitionBy("skill").orderBy("month")
    is_consecutive_month = lag("month").over(skill_window) == add_months("month", -1)
    previous_postings = when(
        is_consecutive_month, lag("postings").over(skill_window)
    ).otherwise(0)
    return (
        skill_counts.withColumn("previous_postings", previous_postings)
        .join(monthly_totals, "month")
        .select(
            "skill",
            month_label("month").alias("posted_month"),
            "postings",
            (col("postings") / col("month_jobs")).alias("share"),
            "previous_postings",
            (col("postings") - col("previous_postings")).alias("growth"),
        )
    )


def skill_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Count co-occurring skill pairs and compute their lift, the ratio of observed to expected co-occurrence.

    Pairs are generated once per distinct skill set, weighted by its job count, and partially aggregated before
    the shuffle. This avoids a self-join on jobs.
    """
    baskets, job_count = _build_skill_baskets(spark, source)
    pairs = count_itemsets(baskets, "skill_a", "skill_b").withColumnRenamed(
        "weight", "postings"
    )
    skill_counts = count_itemsets(baskets, "skill")
    pairs = pairs.join(skill_counts.toDF("skill_a", "jobs_a"), "skill_a").join(
        skill_counts.toDF("skill_b", "jobs_b"), "skill_b"
    )
    lift = (
        col("postings")
        * float(job_count)
        / (col("jobs_a").cast("double") * col("jobs_b"))
    )
    return pairs.select("skill_a", "skill_b", "postings", lift.alias("lift"))


def frequent_skill_sets(spark: SparkSession, source: str) -> DataFrame:
    """Find frequent itemsets of two to four skills, with their posting counts and support."""
    baskets, job_count = _build_skill_baskets(spark, source)
    min_count = max(_MIN_SUPPORT_COUNT, math.ceil(_MIN_SUPPORT * job_count))
    _, *itemsets_by_size = find_frequent_itemsets(baskets, min_count, _MAX_ITEMSET_SIZE)
    return union_all(itemsets_by_size).select(
        *(
            get("combination", index).alias(f"skill_{index + 1}")
            for index in range(_MAX_ITEMSET_SIZE)
        ),
        col("weight").alias("postings"),
        (col("weight") / job_count).alias("support"),
    )


def search_jobs_by_skills(
    spark: SparkSession, source: str, wanted: Sequence[str] | None = None
) -> DataFrame:
    """Find postings that require all ``wanted`` skills (case-insensitive), defaulting to the two most common."""
    jobs, job_skills, skills, companies = read_tables(
        spark, source, "jobs", "job_skills", "skills", "companies"
    )
    links = join_skills(job_skills, skills.withColumn("skill", lower("skill")))
    required_skills = (
        {name.lower() for name in wanted}
        if wanted
        else _get_top_skills(join_jobs(links, jobs), 2)
    )

    matched_skills = (
        links.where(col("skill").isin(required_skills))
        .groupBy("job_id")
        .agg(collect_set("skill").alias("found"))
    )
    jobs_with_company = join_dimension(
        jobs, companies, "company_id", spread_by="job_id"
    )
    matching_jobs = jobs_with_company.join(
        matched_skills.where(size("found") == len(required_skills)),
        "job_id",
        "left_semi",
    )
    return matching_jobs.select(
        "job_id", "job_title", "company_name", "salary_year_avg"
    )


def _read_jobs_and_skill_links(
    spark: SparkSession, source: str
) -> tuple[DataFrame, DataFrame]:
    jobs, job_skills, skills = read_tables(
        spark, source, "jobs", "job_skills", "skills"
    )
    return jobs, join_skills(job_skills, skills)


def _build_skill_baskets(spark: SparkSession, source: str) -> tuple[DataFrame, int]:
    """Return the distinct skill sets weighted by job count, and the number of jobs with at least one skill."""
    jobs, links = _read_jobs_and_skill_links(spark, source)
    baskets = materialize(
        build_weighted_baskets(
            collect_item_sets(links, "job_id", "skill").join(
                jobs, "job_id", "left_semi"
            )
        )
    )
    return baskets, baskets.agg(zeroifnull(F.sum("weight"))).first()[0]


def _get_top_skills(links: DataFrame, limit: int) -> set[str]:
    skill_counts = links.groupBy("skill").agg(
        count_distinct("job_id").alias("postings")
    )
    return {
        row.skill for row in skill_counts.orderBy(desc("postings"), "skill").take(limit)
    }
