"""The normalized model: split staged postings into five tables, and denormalize those back into postings.

Foreign keys are computed by hashing the natural key instead of by a lookup join. After the single shuffle
that deduplicates postings, ``jobs`` and ``job_skills`` therefore need no further shuffle.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    expr,
    md5,
    sort_array,
    zeroifnull,
)

from jobmart.functions.keys import (
    composite_key,
    job_id,
    packed_key_sql,
    unpacked_key_sql,
)
from jobmart.functions.scalars import null_to_false
from jobmart.functions.text import clean_items, null_to_empty_list
from jobmart.operators.dedup import first_per_key
from jobmart.operators.joins import join_dimension, join_dimensions
from jobmart.schemas import FLAG_COLUMNS, JOB_COLUMNS, POSTING_COLUMNS, PRIMARY_KEYS


def with_job_id(staging: DataFrame) -> DataFrame:
    """Add the ``job_id`` key to staged rows, without deduplicating them."""
    return staging.withColumn("job_id", job_id())


def deduplicate_postings(staging: DataFrame) -> DataFrame:
    """Keep the first staged row in source order for each ``job_id``."""
    return first_per_key(with_job_id(staging), ["job_id"], ["src_ord"])


def clean_postings(staging: DataFrame) -> DataFrame:
    """Return the model's input: deduplicated postings with ``job_id`` and with null flags defaulted to false."""
    flags = {name: null_to_false(name) for name in FLAG_COLUMNS}
    return (
        deduplicate_postings(staging)
        .withColumns(flags)
        .select("job_id", *POSTING_COLUMNS)
    )


def companies_of(postings: DataFrame) -> DataFrame:
    """Return the distinct non-null company names with their keys."""
    names = postings.select("company_name").dropna().distinct()
    return names.select(md5("company_name").alias("company_id"), "company_name")


def locations_of(postings: DataFrame) -> DataFrame:
    """Return one row per location string, with its key and its lexicographically smallest country."""
    locations = (
        _select_locations(postings)
        .groupBy("location_string")
        .agg(F.min("country").alias("country"))
    )
    return locations.select(md5("location_string").alias("location_id"), "*")


def build_location_countries(postings: DataFrame) -> DataFrame:
    """Return the distinct pairs of location string and country. The key excludes the country, so it is not unique."""
    return (
        _select_locations(postings)
        .distinct()
        .select(md5("location_string").alias("location_id"), "*")
    )


def explode_skills(postings: DataFrame) -> DataFrame:
    """Explode each posting's cleaned skill list into rows of ``job_id`` and ``skill``."""
    return postings.select("job_id", explode(clean_items("job_skills")).alias("skill"))


def build_skill_rows(exploded_skills: DataFrame) -> DataFrame:
    """Return the distinct ``skill`` values with their keys."""
    return (
        exploded_skills.select("skill")
        .distinct()
        .select(md5("skill").alias("skill_id"), "skill")
    )


def build_job_skill_rows(exploded_skills: DataFrame) -> DataFrame:
    """Convert each pair of ``job_id`` and ``skill`` into a row of the ``job_skills`` bridge table."""
    return exploded_skills.select(
        composite_key("job_id", "skill").alias("id"),
        "job_id",
        md5("skill").alias("skill_id"),
    )


def skills_of(postings: DataFrame) -> DataFrame:
    """Return the distinct stripped, non-empty skills with their keys."""
    return build_skill_rows(explode_skills(postings))


def jobs_of(postings: DataFrame) -> DataFrame:
    """Return one job per posting, with a null foreign key where the company or location is missing."""
    foreign_keys = {
        "company_id": md5("company_name"),
        "location_id": md5("job_location"),
    }
    return postings.withColumns(foreign_keys).select(*JOB_COLUMNS)


def job_skills_of(postings: DataFrame) -> DataFrame:
    """Return one link per posting and distinct skill."""
    return build_job_skill_rows(explode_skills(postings))


def normalize(postings: DataFrame) -> dict[str, DataFrame]:
    """Split postings that have a ``job_id`` into the five tables, parent tables first."""
    return {
        "companies": companies_of(postings),
        "locations": locations_of(postings),
        "skills": skills_of(postings),
        "jobs": jobs_of(postings),
        "job_skills": job_skills_of(postings),
    }


def pack_keys(df: DataFrame) -> DataFrame:
    """Pack the model's key columns into binary to reduce shuffle size.

    Packed keys join and group like the original strings, but sort differently.
    """
    return _with_converted_keys(df, "string", packed_key_sql)


def unpack_keys(df: DataFrame) -> DataFrame:
    """Convert packed key columns back to strings."""
    return _with_converted_keys(df, "binary", unpacked_key_sql)


def join_skills(job_skills: DataFrame, skills: DataFrame) -> DataFrame:
    """Inner join links to ``skills``, adding the skill columns."""
    return join_dimension(job_skills, skills, "skill_id", "inner", spread_by="id")


def join_jobs(links: DataFrame, jobs: DataFrame, *columns: Column | str) -> DataFrame:
    """Inner join links to ``jobs``, adding the given job columns.

    A job has at most one link per skill, so the join key is not skewed.
    """
    return links.join(jobs.select("job_id", *columns), "job_id")


def deduplicate_locations(locations: DataFrame) -> DataFrame:
    """Return one row per ``location_id`` with its minimum string and country, as stored IDs may be duplicated."""
    return locations.groupBy("location_id").agg(
        F.min("location_string").alias("location_string"),
        F.min("country").alias("country"),
    )


def with_company_and_location(
    jobs: DataFrame, companies: DataFrame, locations: DataFrame
) -> DataFrame:
    """Add ``company_name``, ``location_string`` and ``country`` to jobs, null where there is no match."""
    return join_dimensions(
        jobs,
        {"location_id": deduplicate_locations(locations), "company_id": companies},
        spread_by="job_id",
    )


def with_skill_lists(jobs: DataFrame, links: DataFrame) -> DataFrame:
    """Add a sorted ``skills`` array to each job, from links returned by :func:`join_skills`."""
    skill_lists = links.groupBy("job_id").agg(
        sort_array(collect_list("skill")).alias("skills")
    )
    return jobs.join(skill_lists, "job_id", "left").withColumn(
        "skills", null_to_empty_list("skills")
    )


def with_link_counts(
    jobs: DataFrame, links: DataFrame, output_column: str
) -> DataFrame:
    """Add each job's link count as ``output_column``, or 0 if it has no links."""
    counts = links.groupBy("job_id").agg(count("*").alias(output_column))
    return jobs.join(counts, "job_id", "left").withColumn(
        output_column, zeroifnull(output_column)
    )


def denormalize(read: Callable[[str], DataFrame]) -> DataFrame:
    """The five tables put together again: one row per job, with its names and its list of skills."""
    enriched = with_company_and_location(
        read("jobs"), read("companies"), read("locations")
    )
    return with_skill_lists(enriched, join_skills(read("job_skills"), read("skills")))


def _with_converted_keys(
    df: DataFrame, key_type: str, convert: Callable[[str], str]
) -> DataFrame:
    key_columns = [
        name
        for name, dtype in df.dtypes
        if name in PRIMARY_KEYS.values() and dtype == key_type
    ]
    return df.withColumns({name: expr(convert(name)) for name in key_columns})


def _select_locations(postings: DataFrame) -> DataFrame:
    with_location = postings.where("job_location IS NOT NULL")
    return with_location.selectExpr(
        "job_location AS location_string", "job_country AS country"
    )
