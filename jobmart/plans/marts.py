"""Data marts: a less constrained version of the five tables, published in the catalog for SQL users.

Unlike the normalized model, the marts keep every country of a location, never have null foreign keys, and keep
padded and empty skills. Some key constraints therefore do not hold; :func:`reconcile_flows` reports where.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    transform,
    trim,
    when,
)

from jobmart.functions.aggregates import count_label
from jobmart.functions.keys import JOB_ID_SQL
from jobmart.functions.text import clean_items
from jobmart.operators.combine import find_mismatched_keys, union_with_label
from jobmart.operators.intermediate import materialize, create_local_df
from jobmart.plans import model
from jobmart.plans.ingest import STAGING, ingest_csv, publish_staging
from jobmart.schemas import FLAG_COLUMNS, POSTING_COLUMNS, PRIMARY_KEYS
from jobmart.sources import catalog
from jobmart.sources.warehouse import Warehouse, read_table

MARTS_NAMESPACE = "marts"
_POSTINGS_VIEW = f"{catalog.STAGING_NAMESPACE}.stg_jobs"
_CATALOG_OBJECTS = [
    (catalog.STAGING_NAMESPACE, "stg_jobs", "view"),
    *((MARTS_NAMESPACE, name, "table") for name in PRIMARY_KEYS),
]


def build_jobs_mart(postings: DataFrame) -> DataFrame:
    """Build jobs with non-null foreign keys: a missing company or location is hashed as an empty string."""
    return model.jobs_of(postings.fillna("", ["company_name", "job_location"]))


def build_job_skills_mart(postings: DataFrame) -> DataFrame:
    """Build one link per posting and distinct skill. Skills are trimmed of plain spaces only and may be empty."""
    return model.build_job_skill_rows(
        postings.withColumn("skill", explode(_distinct_trimmed_skills()))
    )


def build_marts(postings: DataFrame) -> dict[str, DataFrame]:
    """Build the five marts from cleaned postings. The skills mart keeps the raw, untrimmed skill values."""
    return {
        "companies": model.companies_of(postings),
        "locations": model.build_location_countries(postings),
        "skills": model.build_skill_rows(
            postings.withColumn("skill", explode(array_compact("job_skills")))
        ),
        "jobs": build_jobs_mart(postings),
        "job_skills": build_job_skills_mart(postings),
    }


def publish_postings_view(source_warehouse: Warehouse, target: Warehouse) -> None:
    """Publish ``staging.stg_jobs``, which shows the cleaned postings of whatever ``origin`` has staged at the time."""
    catalog.create_namespace(target, catalog.STAGING_NAMESPACE)
    catalog.register_staging(source_warehouse)
    catalog.register_view(
        source_warehouse.spark,
        _POSTINGS_VIEW,
        _clean_postings_sql(catalog.STAGING_TABLE),
    )


def publish_marts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the view ``staging.stg_jobs`` and the five ``marts`` tables made from it; list what is there."""
    postings = _publish_view_and_marts(
        Warehouse(spark, source), Warehouse(spark, target)
    )
    counts = (
        union_with_label(_read_published_keys(postings), "object_name")
        .groupBy("object_name")
        .agg(
            count("*").alias("row_count"),
            count_distinct("row_key").alias("distinct_keys"),
        )
    )
    objects = create_local_df(
        spark, _CATALOG_OBJECTS, "namespace string, object_name string, kind string"
    )
    return (
        objects.join(counts, "object_name", "left")
        .fillna(0)
        .select(*objects.columns, *counts.columns[1:])
    )


def reload_under_marts(
    spark: SparkSession, source: str, csv_path: str, target: str | None = None
) -> DataFrame:
    """Publish a copy of staging, reload it from CSV and republish; return counts for every object after each phase.

    This shows when SQL users see a new batch: immediately in the view, and in the marts once they are rebuilt.
    ``new_keys`` counts the keys that were not in the object in the first phase.
    """
    warehouse = Warehouse(spark, target)
    publish_staging(
        warehouse, warehouse.write_all({STAGING: read_table(spark, source, STAGING)})
    )
    # Table names are resolved on DataFrame creation and files are immutable, so each phase is a stable snapshot.
    published = _read_published_keys(_publish_view_and_marts(warehouse, warehouse))
    ingest_csv(spark, csv_path, str(warehouse.root))
    view = spark.table(_POSTINGS_VIEW)
    reloaded = _read_published_keys(view)
    rebuilt = _read_published_keys(
        _publish_view_and_marts(Warehouse(spark, str(warehouse.root)), warehouse)
    )
    if view.sameSemantics(spark.table(_POSTINGS_VIEW)):
        # Publishing just materialized this same view, so reuse those rows.
        reloaded["stg_jobs"] = rebuilt["stg_jobs"]
    return _summarize_phases(
        spark, {"published": published, "reloaded": reloaded, "rebuilt": rebuilt}
    )


def location_country_pairs(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the locations mart as a standalone table, with one row per distinct location string and country."""
    postings = model.clean_postings(read_table(spark, source, "staging_jobs"))
    return Warehouse(spark, target).replace(
        "location_country_pairs", model.build_location_countries(postings)
    )


def jobs_hashed_fk(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the jobs mart as a standalone table, with non-null company and location foreign keys."""
    postings = model.clean_postings(read_table(spark, source, "staging_jobs"))
    return Warehouse(spark, target).replace("jobs_hashed_fk", build_jobs_mart(postings))


def reconcile_flows(spark: SparkSession, source: str) -> DataFrame:
    """Return the keys on which the marts and the normalized tables differ when built from the same staging data."""
    postings = materialize(
        model.clean_postings(read_table(spark, source, "staging_jobs")).drop(
            "job_type_skills"
        )
    )
    marts = build_marts(postings)
    normalized = model.normalize(postings)
    # Links depend only on their own posting, so most of the largest table need not be built or compared.
    mismatched_postings = postings.where(
        _distinct_trimmed_skills() != clean_items("job_skills")
    )
    marts["job_skills"] = build_job_skills_mart(mismatched_postings)
    normalized["job_skills"] = model.job_skills_of(mismatched_postings)

    mismatches = {
        name: find_mismatched_keys(marts[name], normalized[name], key).toDF(
            "row_key", "marts_rows", "model_rows"
        )
        for name, key in PRIMARY_KEYS.items()
    }
    mismatch_type = (
        when(col("model_rows") == 0, "only_marts")
        .when(col("marts_rows") == 0, "only_model")
        .otherwise("different")
    )
    return union_with_label(mismatches, "table_name").withColumn(
        "difference", mismatch_type
    )


def _distinct_trimmed_skills() -> Column:
    return array_distinct(
        transform(array_compact("job_skills"), lambda item: trim(item))
    )


def _clean_postings_sql(staging_table: str) -> str:
    """Return the SQL equivalent of :func:`jobmart.plans.model.clean_postings`, as catalog views require SQL."""
    columns = [
        f"ifnull({name}, false) AS {name}" if name in FLAG_COLUMNS else name
        for name in POSTING_COLUMNS
    ]
    return f"""
        FROM {staging_table}
        |> EXTEND {JOB_ID_SQL} AS job_id
        |> EXTEND row_number() OVER (PARTITION BY job_id ORDER BY src_ord) AS place
        |> WHERE place = 1
        |> SELECT job_id, {", ".join(columns)}
    """


def _publish_view_and_marts(
    source_warehouse: Warehouse, target: Warehouse
) -> DataFrame:
    """Publish the view and then the marts; return the materialized view rows the marts were built from."""
    publish_postings_view(source_warehouse, target)
    postings = materialize(
        source_warehouse.spark.table(_POSTINGS_VIEW).drop("job_type_skills")
    )
    marts = {
        f"{MARTS_NAMESPACE}.{name}": df for name, df in build_marts(postings).items()
    }
    target.publish(target.write_all(marts))
    catalog.create_namespace(target, MARTS_NAMESPACE)
    for name in marts:
        catalog.register_table(target, name)
    return postings


def _read_published_keys(postings: DataFrame) -> dict[str, DataFrame]:
    """Return ``row_key`` DataFrames by object name, for the given view rows and for each mart in the catalog."""
    mart_keys = {
        name: postings.sparkSession.table(f"{MARTS_NAMESPACE}.{name}").selectExpr(
            f"{key} AS row_key"
        )
        for name, key in PRIMARY_KEYS.items()
    }
    return {"stg_jobs": postings.selectExpr("job_id AS row_key"), **mart_keys}


def _summarize_phases(
    spark: SparkSession, phases: Mapping[str, Mapping[str, DataFrame]]
) -> DataFrame:
    """Count the rows, distinct keys and new keys in each phase's :func:`_read_published_keys` result.

    Each version of an object is read only once and is labelled with the first phase in which it appears.
    """
    phase_rows, versions = [], {}
    for phase, objects in phases.items():
        for name, keys in objects.items():
            version = next(
                other
                for other in phases
                if other == phase or phases[other][name].sameSemantics(keys)
            )
            phase_rows.append((phase, name, version))
            versions.setdefault(version, {})[name] = keys

    labelled = {
        version: union_with_label(objects, "object_name")
        for version, objects in versions.items()
    }
    by_key = union_with_label(labelled, "version").groupBy("object_name", "row_key")
    key_counts = by_key.agg(
        *(count_label("version", version).alias(version) for version in versions)
    )
    flagged = key_counts.withColumn("is_new", col("published") == 0)
    unpivoted = flagged.unpivot(
        ["object_name", "is_new"], list(versions), "version", "n"
    )
    counts = (
        unpivoted.where("n > 0")
        .groupBy("version", "object_name")
        .agg(
            F.sum("n").alias("row_count"),
            count("*").alias("distinct_keys"),
            count_if("is_new").alias("new_keys"),
        )
    )
    phase_versions = create_local_df(
        spark, phase_rows, "phase string, object_name string, version string"
    )
    summary = phase_versions.join(counts, ["version", "object_name"], "left").fillna(0)
    return summary.select(
        "phase", "object_name", "row_count", "distinct_keys", "new_keys"
    )
