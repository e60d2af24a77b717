"""Archival of old postings from the live model to a self-contained archive with the same five tables."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from jobmart.errors import ConfigurationError
from jobmart.functions.aggregates import count_label
from jobmart.operators.combine import union_with_label
from jobmart.schemas import FOREIGN_KEYS, MODEL_TABLES, PRIMARY_KEYS
from jobmart.sources.warehouse import Warehouse

DEFAULT_CUTOFF = datetime(2023, 7, 1)
_DIMENSION_KEYS = [key for key in FOREIGN_KEYS if key.parent != "jobs"]


def archive_old_jobs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    archive: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Move jobs posted before ``cutoff``, and their ``job_skills`` rows, to ``archive``.

    Companies, locations and skills referenced by archived rows are copied, and remain live only if a live row also
    references them. Jobs with no posted date are not archived. The archive is published first and skips rows it
    already contains, so an interrupted run can safely be retried.

    Returns the archived and live row counts for each key in the archive.
    """
    live_warehouse = Warehouse(spark, target)
    archive_warehouse = Warehouse(spark, archive)
    if (target is None) != (archive is None) or str(live_warehouse.root) == str(
        archive_warehouse.root
    ):
        raise ConfigurationError(
            "name a target and a separate archive, or neither for a dry run"
        )
    tables = {
        name: live_warehouse.read_or_start_from(Warehouse(spark, source), name)
        for name in MODEL_TABLES
    }

    is_old = (
        col("job_posted_date") < lit(cutoff.isoformat()).cast("timestamp_ntz")
    ).eqNullSafe(True)
    old_jobs = tables["jobs"].where(is_old)
    to_archive = {
        "jobs": old_jobs,
        "job_skills": _semi_join(tables["job_skills"], "job_id", old_jobs),
    }
    to_retain = {
        "jobs": tables["jobs"].where(~is_old),
        "job_skills": _anti_join(tables["job_skills"], "job_id", old_jobs),
    }
    new_archive_files = archive_warehouse.write_all(
        _exclude_archived_rows(archive_warehouse, to_archive)
    )
    live_files = live_warehouse.write_all(to_retain)

    archive_dimensions, live_dimensions = {}, {}
    for child, column, parent in _DIMENSION_KEYS:
        archived = archive_warehouse.load(
            archive_warehouse.files(child).followed_by(new_archive_files[child])
            if archive_warehouse.has(child)
            else new_archive_files[child]
        )
        archive_dimensions[parent] = _semi_join(tables[parent], column, archived)
        unreferenced = _anti_join(
            archive_dimensions[parent], column, live_warehouse.load(live_files[child])
        )
        live_dimensions[parent] = _anti_join(tables[parent], column, unreferenced)
    archive_warehouse.append(
        new_archive_files
        | archive_warehouse.write_all(
            _exclude_archived_rows(archive_warehouse, archive_dimensions)
        )
    )
    live_warehouse.publish(live_files | live_warehouse.write_all(live_dimensions))
    return _count_rows_per_key(archive_warehouse, live_warehouse)


def _semi_join(left: DataFrame, join_key: str, right: DataFrame) -> DataFrame:
    """Return the ``left`` rows with a match in ``right``, whose keys are deduplicated first to avoid skew."""
    return left.join(right.select(join_key).distinct(), join_key, "left_semi").select(
        left.columns
    )


def _anti_join(left: DataFrame, join_key: str, right: DataFrame) -> DataFrame:
    return left.join(right.select(join_key).distinct(), join_key, "left_anti").select(
        left.columns
    )


def _exclude_archived_rows(
    archive: Warehouse, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    return {
        name: df.exceptAll(archive.read(name)) if archive.has(name) else df
        for name, df in tables.items()
    }


def _count_rows_per_key(archive: Warehouse, live: Warehouse) -> DataFrame:
    def read_primary_keys(warehouse: Warehouse) -> DataFrame:
        keys_by_table = {
            name: warehouse.read(name).select(col(key).alias("row_key"))
            for name, key in PRIMARY_KEYS.items()
        }
        return union_with_label(keys_by_table, "table_name")

    sides = {"archived": read_primary_keys(archive), "live": read_primary_keys(live)}
    counts = [count_label("side", side).alias(f"{side}_rows") for side in sides]
    return (
        union_with_label(sides, "side")
        .groupBy("table_name", "row_key")
        .agg(*counts)
        .where("archived_rows > 0")
    )
