"""Single-pass approximate aggregations that use fixed-size sketches instead of shuffling raw values.

Each input partition produces a sketch, and a very large table has too many for one task to merge. Sketches
are therefore merged in two stages: first within shards of partitions, then across shards.
"""

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    spark_partition_id,
    when,
    xxhash64,
)

from jobmart.functions.periods import month_label, month_start, year_label
from jobmart.schemas import MONEY
from jobmart.sources.warehouse import Warehouse, read_table

_PARTITIONS_PER_SHARD = 1_000

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14

PERCENTILES = (10, 25, 50, 75, 90)
# A KLL sketch of this size has a rank error of about 0.15%, and is exact for groups up to this size.
_KLL_SIZE = 2_000

_PROFILED_COLUMNS = ("job_title", "company_name", "job_location")
# With this many counters, counts are overestimated by at most 0.025% of the rows. A threshold of 0.45%
# therefore reports every value above 0.5% and none below 0.4%, giving at most 250 values.
_MAX_TRACKED_ITEMS = 10_000
_MIN_FREQUENT_SHARE = 0.0045
_MAX_FREQUENT_VALUES = 250


def monthly_summaries(jobs: DataFrame) -> DataFrame:
    """Return the ``postings`` count and mergeable HLL sketches of ``companies`` and ``titles`` per ``month``."""

    def build_hll_sketch(column: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        return hll_sketch_agg(
            when(isnotnull(column), xxhash64(column)), _HLL_LOG_REGISTERS
        )

    dated_jobs = jobs.where("job_posted_date IS NOT NULL").withColumn(
        "month", month_start("job_posted_date")
    )
    shard_sketches = _group_by_shard(dated_jobs, "month").agg(
        count("*").alias("postings"),
        build_hll_sketch("company_id").alias("companies"),
        build_hll_sketch("job_title").alias("titles"),
    )
    return _merge_summaries(shard_sketches, "month")


def estimate_distinct_by_period(summaries: DataFrame) -> DataFrame:
    """Estimate distinct companies and titles per month, per year and overall, using only the monthly summaries."""
    period = explode(array(month_label("month"), year_label("month"), lit("all")))
    return _merge_summaries(summaries.withColumn("period", period), "period").select(
        "period",
        "postings",
        hll_sketch_estimate("companies").alias("companies_estimate"),
        hll_sketch_estimate("titles").alias("titles_estimate"),
    )


def approx_distinct_counts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate distinct companies and titles per period, and write the underlying ``monthly_summaries`` table."""
    summaries = monthly_summaries(read_table(spark, source, "jobs"))
    return estimate_distinct_by_period(
        Warehouse(spark, target).replace("monthly_summaries", summaries)
    )


def approx_salary_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate yearly salary percentiles by role and search location. Every estimate is an observed salary."""
    # Sketch salaries as scaled integers to preserve all 18 digits; a double would lose precision.
    scale_factor = 10**MONEY.scale
    scaled_salary = (col("salary_year_avg") * scale_factor).cast("bigint")
    group_keys = ["job_title_short", "search_location"]
    shard_sketches = _group_by_shard(
        read_table(spark, source, "jobs").where("salary_year_avg IS NOT NULL"),
        *group_keys,
    ).agg(
        count("*").alias("salaried"),
        kll_sketch_agg_bigint(scaled_salary, _KLL_SIZE).alias("sketch"),
    )
    merged_sketches = shard_sketches.groupBy(*group_keys).agg(
        F.sum("salaried").alias("salaried"),
        kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"),
    )

    quantiles = kll_sketch_get_quantile_bigint(
        "sketch", lit([pct / 100 for pct in PERCENTILES])
    )
    percentile_rows = merged_sketches.select(
        "*",
        explode(map_from_arrays(lit(list(PERCENTILES)), quantiles)).alias(
            "pct", "units"
        ),
    )
    estimate = (col("units").cast("decimal(18,0)") / scale_factor).cast(MONEY)
    return percentile_rows.select(
        *group_keys, "pct", "salaried", estimate.alias("estimate")
    )


def approx_frequent_values(spark: SparkSession, source: str) -> DataFrame:
    """Find titles, companies and locations that make up about 0.5 percent or more of non-null staging values."""
    unpivoted = read_table(spark, source, "staging_jobs").unpivot(
        [], _PROFILED_COLUMNS, "column_name", "value"
    )
    shard_sketches = _group_by_shard(
        unpivoted.where("value IS NOT NULL"), "column_name"
    ).agg(
        count("*").alias("filled"),
        expr(f"approx_top_k_accumulate(value, {_MAX_TRACKED_ITEMS})").alias("sketch"),
    )
    merged_sketches = shard_sketches.groupBy("column_name").agg(
        F.sum("filled").alias("filled"),
        expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_ITEMS})").alias("sketch"),
    )
    top_values = merged_sketches.selectExpr(
        "*", f"inline(approx_top_k_estimate(sketch, {_MAX_FREQUENT_VALUES}))"
    )
    frequent_values = top_values.where(
        col("count") >= col("filled") * _MIN_FREQUENT_SHARE
    )
    return frequent_values.selectExpr(
        "column_name", "item AS frequent_value", "count AS estimate"
    )


def _group_by_shard(rows: DataFrame, *keys: str) -> GroupedData:
    return rows.withColumn(
        "shard", floor(spark_partition_id() / _PARTITIONS_PER_SHARD)
    ).groupBy("shard", *keys)


def _merge_summaries(summaries: DataFrame, key: str) -> DataFrame:
    sketches = [hll_union_agg(name).alias(name) for name in ("companies", "titles")]
    return summaries.groupBy(key).agg(F.sum("postings").alias("postings"), *sketches)
