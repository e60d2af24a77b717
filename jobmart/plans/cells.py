"""Diagnostic views that show how each cleaning rule parses the values in a raw delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, length, lit, when

from jobmart.functions.nested import parse_groups, parse_list, to_uniform_json
from jobmart.functions.scalars import (
    parse_flag_or_false,
    flag_or_null,
    parse_nullable_flag,
)
from jobmart.functions.text import (
    is_missing_marker,
    marker_to_null,
    null_to_empty_list,
    strip,
)
from jobmart.operators.intermediate import repartition_small_input
from jobmart.schemas import FLAG_COLUMNS, POSTING_COLUMNS
from jobmart.sources.warehouse import read_table


def normalize_semi_structured(spark: SparkSession, source: str) -> DataFrame:
    """Normalize both skill columns of ``raw_postings`` from JSON or Python literals to a uniform JSON format."""
    raw = repartition_small_input(read_table(spark, source, "raw_postings"))
    json_columns = [
        to_uniform_json(marker_to_null(raw[name])).alias(name)
        for name in ("job_skills", "job_type_skills")
    ]
    return raw.select("src_ord", *json_columns)


def parse_skill_lists(spark: SparkSession, source: str) -> DataFrame:
    """Parse each raw ``job_skills`` value into an array, whatever its format. Missing values become empty arrays."""
    raw = repartition_small_input(read_table(spark, source, "raw_postings"))
    return raw.select(
        "src_ord",
        null_to_empty_list(parse_list(marker_to_null(raw.job_skills))).alias("skills"),
    )


def parse_skill_groups(spark: SparkSession, source: str) -> DataFrame:
    """Explode each raw category dictionary into one row per category, with its array of skills."""
    raw = repartition_small_input(read_table(spark, source, "raw_postings"))
    return raw.select(
        "src_ord",
        explode(parse_groups(raw.job_type_skills)).alias("category", "skills"),
    )


def parse_flags(spark: SparkSession, source: str) -> DataFrame:
    """Parse each raw boolean value with all three flag parsers, for side-by-side comparison."""
    unpivoted = read_table(spark, source, "raw_postings").unpivot(
        "src_ord", FLAG_COLUMNS, "column_name", "cell"
    )
    return unpivoted.select(
        "src_ord",
        "column_name",
        flag_or_null(unpivoted.cell).alias("tristate"),
        parse_flag_or_false(unpivoted.cell).alias("default_false"),
        parse_nullable_flag(unpivoted.cell).alias("keep_null"),
    )


def profile_raw_columns(spark: SparkSession, source: str) -> DataFrame:
    """Count the nulls, missing-value markers, blanks, populated cells and distinct values in each raw column.

    Cells are pre-aggregated by value, so each distinct string is classified once and shuffled once per task.
    """
    raw = repartition_small_input(read_table(spark, source, "raw_postings"))
    value_counts = (
        raw.unpivot([], POSTING_COLUMNS, "column_name", "cell")
        .groupBy("column_name", "cell")
        .count()
    )
    # Add a zero-count row per column so that every column is profiled even when the delivery is empty.
    column_names = spark.range(1).select(
        explode(lit(list(POSTING_COLUMNS))).alias("column_name")
    )
    value_counts = value_counts.unionByName(
        column_names.withColumn("count", lit(0)), allowMissingColumns=True
    )

    cell = col("cell")
    kind = (
        when(cell.isNull(), "null")
        .when(is_missing_marker(cell), "marker")
        .when(strip(cell) == "", "blank")
        .otherwise("value")
    )
    is_value = col("kind") == "value"
    counts_by_kind = [
        F.sum(when(col("kind") == name, col("count")).otherwise(0)).alias(
            f"{name}_cells"
        )
        for name in ("null", "marker", "blank", "value")
    ]
    return (
        value_counts.withColumn("kind", kind)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            *counts_by_kind,
            count_if(is_value).alias("distinct_values"),
            F.max(when(is_value, length(cell))).alias("max_length"),
        )
    )
