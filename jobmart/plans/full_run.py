"""End-to-end pipelines from CSV files to the normalized tables, each run as a single command."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, min_by

from jobmart.plans.ingest import (
    STAGING,
    read_csv_records,
    publish_staging,
    stage_all_columns,
    read_staging_with_lineage,
    write_records,
)
from jobmart.plans.model import with_job_id
from jobmart.plans.normalize import replace_model, read_stored_postings
from jobmart.plans.suites import (
    MODEL_KEY_CHECKS,
    POST_LOAD_CHECKS,
    TABLE_SIZES,
    run_suites,
)
from jobmart.schemas import RECORD_KEY
from jobmart.sources.csv_files import read_csv
from jobmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_STAGE_CHECKS = {
    "load": TABLE_SIZES,
    "model_keys": MODEL_KEY_CHECKS,
    "post_load": POST_LOAD_CHECKS,
}


def load_and_test(
    spark: SparkSession, csv_path: str, target: str | None = None
) -> DataFrame:
    """Load CSV into staging, rebuild the normalized tables, and report row counts and results of both check suites.

    Every step fully overwrites its tables, so an interrupted run can safely be retried.
    """
    warehouse = Warehouse(spark, target)
    log.info("stage 1 of 3: loading %s into staging", csv_path)
    staging = publish_staging(
        warehouse, write_records(warehouse, read_csv_records(spark, csv_path))
    )

    log.info("stage 2 of 3: normalizing")
    postings = replace_model(warehouse, staging)

    log.info("stage 3 of 3: checking")
    results = run_suites(
        spark,
        lambda name: postings if name == "stg_jobs" else warehouse.read(name),
        _STAGE_CHECKS,
    )
    return results.selectExpr("suite AS stage", "item", "observed", "status")


def normalize_csv_folder(
    spark: SparkSession, csv_path: str, target: str | None = None
) -> DataFrame:
    """Load CSV files into a staging table that keeps all their columns, and rebuild the normalized tables from it.

    Returns every job with its lineage (source file and record) and its number of staged records.
    """
    warehouse = Warehouse(spark, target)
    stage_all_columns(warehouse, *read_csv(spark, csv_path))
    replace_model(warehouse, warehouse.read(STAGING))

    first_record = [min_by(name, "src_ord").alias(name) for name in RECORD_KEY]
    records_by_job = with_job_id(read_staging_with_lineage(warehouse)).groupBy("job_id")
    return records_by_job.agg(*first_record, count("*").alias("staged_records")).join(
        read_stored_postings(warehouse), "job_id"
    )
