"""Repair key violations left in a stored model by earlier, less strictly validated loads."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    every,
    explode,
    expr,
    isnotnull,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from jobmart.functions.aggregates import count_label
from jobmart.functions.keys import composite_key, unpacked_key_sql
from jobmart.functions.text import null_to_empty_list
from jobmart.operators.combine import union_all, union_with_label
from jobmart.operators.dedup import first_per_key
from jobmart.operators.intermediate import materialize
from jobmart.operators.joins import join_dimension, join_dimensions
from jobmart.plans.audits import find_mismatched_job_keys
from jobmart.plans.model import (
    join_skills,
    pack_keys,
    deduplicate_locations,
    unpack_keys,
    join_jobs,
)
from jobmart.plans.suites import publish_if_keys_hold
from jobmart.schemas import FOREIGN_KEYS, MODEL_TABLES, PRIMARY_KEYS
from jobmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

KEY_CHANGES_TABLE = "job_key_changes"

# Columns whose non-null counts show how many values each repair removed.
_AFFECTED_COLUMNS = (
    ("locations", "location_id"),
    ("jobs", "company_id"),
    ("jobs", "location_id"),
    ("job_skills", "id"),
)


def repair_model(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Repair the stored model so that it satisfies all primary and foreign key constraints.

    Deduplicates locations by id, sets orphaned foreign keys in jobs to null, and drops links to a missing
    job or skill. All jobs are retained. Returns each affected column's non-null count before and after.
    """
    source_warehouse = Warehouse(spark, source)
    warehouse = Warehouse(spark, target)
    companies, locations, skills, jobs, job_skills = map(
        source_warehouse.read, MODEL_TABLES
    )
    deduped_locations = deduplicate_locations(locations)
    repaired = {
        "companies": companies,
        "locations": deduped_locations,
        "skills": skills,
        "jobs": _nullify_orphan_references(
            jobs, {"location_id": deduped_locations, "company_id": companies}
        ),
        "job_skills": join_jobs(join_skills(job_skills, skills), jobs).select(
            *job_skills.columns
        ),
    }
    publish_if_keys_hold(
        warehouse, warehouse.write_all(repaired), PRIMARY_KEYS, FOREIGN_KEYS
    )

    def count_non_null(table: str, column: str) -> DataFrame:
        snapshots = union_with_label(
            {"before": source_warehouse.read(table), "after": warehouse.read(table)},
            "state",
        )
        return snapshots.where(isnotnull(column)).agg(
            count_label("state", "before").alias("values_before"),
            count_label("state", "after").alias("values_after"),
        )

    return union_with_label(
        {
            f"{table}.{column}": count_non_null(table, column)
            for table, column in _AFFECTED_COLUMNS
        },
        "column_name",
    )


def rekey_jobs(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Recompute mismatched job keys from their column values, update the skill links, and deduplicate both.

    On a key collision, the job that already had the key is kept, or else the one with the lowest old key. Jobs with an
    unknown company keep their keys. Jobs, links and the ``job_key_changes`` log are published atomically. Returns
    every job with its old key, the number of source jobs merged into it, and its link ids.
    """
    source_warehouse = Warehouse(spark, source)
    warehouse = Warehouse(spark, target)
    companies, skills, jobs, job_skills = map(
        source_warehouse.read, ("companies", "skills", "jobs", "job_skills")
    )
    audit_observation = Observation()
    counters = [
        count_label("problem", name).alias(name)
        for name in ("mismatch", "unknown_company")
    ]
    mismatches = materialize(
        find_mismatched_job_keys(jobs, companies).observe(audit_observation, *counters)
    )
    key_changes = mismatches.dropna().selectExpr(
        "job_id AS old_job_id", "expected_job_id AS new_job_id"
    )

    input_observation = Observation()
    output_observation = Observation()
    rekeyed_jobs = _rekey_jobs(jobs, key_changes, input_observation).observe(
        output_observation, every(isnotnull("job_id")).alias("keyed")
    )
    rekeyed_links = _rekey_job_skills(job_skills, skills, key_changes)
    change_log = (
        key_changes.union(warehouse.read(KEY_CHANGES_TABLE)).distinct()
        if warehouse.has(KEY_CHANGES_TABLE)
        else key_changes
    )

    warehouse.adopt(source_warehouse, ("companies", "locations", "skills"))
    tables = {
        "jobs": rekeyed_jobs,
        "job_skills": rekeyed_links,
        KEY_CHANGES_TABLE: change_log,
    }
    written = warehouse.write_all(tables)
    warehouse.publish(written | {"jobs": written["jobs"].without_columns("old_job_id")})
    # Reuse the row count observed during the write, unless the table is empty or contains null keys.
    n_jobs = (
        input_observation.get["rows"]
        if output_observation.get["keyed"]
        else jobs.count()
    )
    metrics = audit_observation.get | {"merged": n_jobs - written["jobs"].rows}
    log.info(
        "rekeyed %(mismatch)d jobs, merged %(merged)d, and left %(unknown_company)d of unknown companies",
        metrics,
    )
    return _summarize_rekeyed_jobs(
        warehouse.load(written["jobs"]), warehouse.read("job_skills"), key_changes
    )


def _nullify_orphan_references(
    jobs: DataFrame, parents: dict[str, DataFrame]
) -> DataFrame:
    parent_keys = {
        key: parent.select(key, col(key).alias(f"known_{key}"))
        for key, parent in parents.items()
    }
    joined = join_dimensions(jobs, parent_keys, spread_by="job_id")
    return joined.withColumns({key: col(f"known_{key}") for key in parents}).select(
        *jobs.columns
    )


def _rekey_jobs(
    jobs: DataFrame, key_changes: DataFrame, observation: Observation
) -> DataFrame:
    """Apply the key changes and keep one job per key. ``old_job_id`` is null for keys that no change affects."""
    affected, unaffected = _split_affected_rows(jobs, key_changes, observation)
    deduped_affected = first_per_key(
        _with_new_keys(affected, key_changes), ["job_id"], ["is_moved", "old_job_id"]
    )
    deduped_unaffected = first_per_key(unaffected, ["job_id"], ["job_id"])
    return union_all(
        [
            deduped_affected.select(*jobs.columns, "old_job_id"),
            unpack_keys(deduped_unaffected),
        ]
    )


def _rekey_job_skills(
    job_skills: DataFrame, skills: DataFrame, key_changes: DataFrame
) -> DataFrame:
    """Apply the job key changes to the links and deduplicate them by job and skill."""
    affected, unaffected = _split_affected_rows(job_skills, key_changes)
    links = _with_new_keys(
        join_dimension(
            affected, skills, "skill_id", spread_by="id", skewed_like=job_skills
        ),
        key_changes,
    )
    link_id = when(
        col("is_moved") & isnotnull("skill"), composite_key("job_id", "skill")
    ).otherwise(col("id"))
    deduped_affected = first_per_key(
        links.withColumn("id", link_id), ["job_id", "skill_id"], ["is_moved", "id"]
    )
    deduped_unaffected = first_per_key(
        unaffected, ["job_id", "skill_id"], [expr(unpacked_key_sql("id"))]
    )
    return union_all(
        [deduped_affected.select(job_skills.columns), unpack_keys(deduped_unaffected)]
    )


def _split_affected_rows(
    df: DataFrame, key_changes: DataFrame, observation: Observation | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split rows into affected (``job_id`` is null or an old or new key of a change) and unaffected (keys packed).

    Both outputs reuse one shuffle. The unaffected rows stay partitioned by job, so they need no further shuffle.
    ``observation`` counts rows with a non-null ``job_id`` after the shuffle, where a retried task is counted only once.
    """
    changed_keys = pack_keys(
        key_changes.select(explode(array("old_job_id", "new_job_id")).alias("job_id"))
    ).distinct()
    partitioned = pack_keys(df).where("job_id IS NOT NULL").repartition("job_id")
    flagged = partitioned.join(
        changed_keys.withColumn("is_involved", lit(True)), "job_id", "left"
    )
    observed = (
        flagged.observe(observation, count("*").alias("rows"))
        if observation
        else flagged
    )
    affected = flagged.where("is_involved").select(df.columns)
    unaffected = observed.where("is_involved IS NULL").select(df.columns)
    return unpack_keys(affected).union(df.where("job_id IS NULL")), unaffected


def _with_new_keys(df: DataFrame, key_changes: DataFrame) -> DataFrame:
    joined = df.withColumnRenamed("job_id", "old_job_id").join(
        key_changes, "old_job_id", "left"
    )
    return joined.selectExpr(
        "*",
        "ifnull(new_job_id, old_job_id) AS job_id",
        "isnotnull(new_job_id) AS is_moved",
    )


def _summarize_rekeyed_jobs(
    jobs: DataFrame, job_skills: DataFrame, key_changes: DataFrame
) -> DataFrame:
    new_keys = pack_keys(key_changes.selectExpr("new_job_id AS job_id"))
    rekey_counts = new_keys.groupBy("job_id").agg(count("*").alias("arrivals"))
    unpacked_ids = expr(
        f"transform(collect_list(id), link -> {unpacked_key_sql('link')})"
    )
    link_ids = (
        pack_keys(job_skills)
        .groupBy("job_id")
        .agg(sort_array(unpacked_ids).alias("link_ids"))
    )
    source_job_count = zeroifnull("arrivals") + (
        col("job_id") == col("old_job_id")
    ).cast("bigint")
    enriched = unpack_keys(
        pack_keys(jobs)
        .join(rekey_counts, "job_id", "left")
        .join(link_ids, "job_id", "left")
    )
    return enriched.withColumn("old_job_id", coalesce("old_job_id", "job_id")).select(
        "job_id",
        "old_job_id",
        "job_via",
        source_job_count.alias("source_jobs"),
        null_to_empty_list("link_ids").alias("link_ids"),
    )
