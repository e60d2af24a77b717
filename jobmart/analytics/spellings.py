"""Entity resolution for spelling variants of skill and company names."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    length,
    lit,
    lower,
    md5,
    overlay,
    regexp_replace,
    sequence,
    struct,
    unhex,
    when,
    zeroifnull,
)

from jobmart.functions.keys import composite_key
from jobmart.functions.text import empty_to_null, strip, words
from jobmart.operators.components import connected_components
from jobmart.operators.intermediate import materialize, repartition_small_input
from jobmart.operators.joins import join_dimension, with_group_aggregates
from jobmart.plans.model import join_skills
from jobmart.sources.warehouse import Warehouse, read_table, read_tables

# Legal entity suffixes, which do not distinguish one company from another.
LEGAL_SUFFIXES = ("inc", "ltd", "llc")
# Below this length, a one-character difference is more likely a different name than a typo.
MIN_TYPO_LENGTH = 8


def unify_skill_spellings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Merge skills that differ only in case or surrounding whitespace, and remap their job links.

    The spelling with the most links is canonical. Returns each original spelling with its canonical spelling
    and the posting count of the merged skill.
    """
    skills, job_skills = read_tables(spark, source, "skills", "job_skills")
    spellings = skills.withColumn("folded", lower(strip("skill"))).where("folded != ''")
    spelling_counts = spellings.join(
        job_skills.groupBy("skill_id").count(), "skill_id", "left"
    )
    canonical_spelling = F.min(struct(-zeroifnull("count"), "skill", "skill_id")).alias(
        "canonical"
    )
    mapping = materialize(
        with_group_aggregates(
            spelling_counts, "folded", "skill_id", canonical_spelling
        ).selectExpr(
            "skill_id",
            "skill",
            "canonical.skill_id AS canonical_id",
            "canonical.skill AS canonical_skill",
        )
    )

    links = (
        join_skills(job_skills, mapping)
        .select("job_id", "canonical_id", "canonical_skill")
        .distinct()
    )
    canonical_tables = {
        "skills": mapping.where("skill_id = canonical_id").select("skill_id", "skill"),
        "job_skills": links.select(
            composite_key("job_id", "canonical_skill").alias("id"),
            "job_id",
            col("canonical_id").alias("skill_id"),
        ),
    }
    warehouse = Warehouse(spark, target)
    warehouse.publish(warehouse.write_all(canonical_tables))

    posting_counts = (
        warehouse.read("job_skills")
        .groupBy(col("skill_id").alias("canonical_id"))
        .count()
    )
    return mapping.join(posting_counts, "canonical_id", "left").select(
        "skill_id", "skill", "canonical_skill", zeroifnull("count").alias("postings")
    )


def company_name_groups(spark: SparkSession, source: str) -> DataFrame:
    """Cluster company names that differ in case, punctuation or legal suffix, or by a chain of single edits."""
    companies = repartition_small_input(
        read_table(spark, source, "companies")
    ).withColumn("form", normalize_company_name("company_name"))
    # A name with no letters or digits gets its own node. Normalized names have no colon, so the id cannot collide.
    node_id = text_node_id(
        coalesce(empty_to_null("form"), concat(lit(":"), "company_id"))
    )
    edges = build_single_edit_edges(
        companies.where(length("form") >= MIN_TYPO_LENGTH), "form"
    )
    with_components = join_dimension(
        companies.withColumn("node", node_id),
        connected_components(edges),
        "node",
        spread_by="company_id",
    )

    members = materialize(
        with_components.select(
            "company_id", "company_name", coalesce("component", "node").alias("group")
        )
    )
    aggregates = F.min("company_name").alias("group_name"), count("*").alias(
        "group_size"
    )
    return with_group_aggregates(members, "group", "company_id", *aggregates).drop(
        "group"
    )


def normalize_company_name(column: str) -> Column:
    """Reduce a company name to lowercase letters and digits, dropping any trailing legal suffix."""
    joined_words = array_join(words(column), " ")
    return regexp_replace(joined_words, rf" (?:(?:{'|'.join(LEGAL_SUFFIXES)})\z)?", "")


def text_node_id(text: Column) -> Column:
    """Return the MD5 digest of a string as its node id, which keeps graph rows small for any string length."""
    return unhex(md5(text))


def build_single_edit_edges(df: DataFrame, column: str) -> DataFrame:
    """Build edges that connect the :func:`text_node_id` of strings at Levenshtein distance 1, in code points.

    Each string is assigned to one bucket for itself and one for each single-code-point deletion. Strings in a
    bucket are one edit from the shorter string, if it exists, or otherwise from each other if the deletion was
    at the same position. In both cases each string links to a single hub rather than to all the others. A bucket
    holds at most one string per position and character of the alphabet, regardless of table size.
    """
    text = col(column)
    is_original = col("place") == 0
    deletions = (
        df.select(column)
        .distinct()
        .withColumn("place", explode(sequence(lit(0), length(text))))
    )
    variant = when(is_original, text).otherwise(overlay(text, lit(""), "place", 1))
    bucketed = deletions.select(
        text_node_id(text).alias("a"), "place", text_node_id(variant).alias("bucket")
    )

    bucket_window = Window.partitionBy("bucket").orderBy("place")
    shorter_text_node = first(when(is_original, col("a"))).over(bucket_window)
    min_node_at_position = F.min("a").over(
        bucket_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return bucketed.select(
        "a", coalesce(shorter_text_node, min_node_at_position).alias("b")
    ).where("a != b")
