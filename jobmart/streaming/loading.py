"""Streaming loads into staging and the normalized tables, with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.operators.combine import find_new_rows
from jobmart.plans import model
from jobmart.plans.ingest import (
    OVERLONG,
    POSITIONS_PER_FILE,
    STAGING,
    parse_ordered_records,
    read_staging_with_lineage,
    write_records,
)
from jobmart.plans.loads import insert_new_rows
from jobmart.schemas import MODEL_TABLES, TABLE_SCHEMAS, STAGING_LINEAGE_SCHEMA
from jobmart.sources.catalog import follow_staging
from jobmart.sources.warehouse import Batch, Files, Warehouse
from jobmart.streaming.runner import DEFAULT_TRIGGER, StreamSource, Pace, run_stream

_NEW_POSTINGS_TABLE = "latest_new_postings"


def stream_ingest_staging(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Append typed records from incoming CSV files to ``staging_jobs``, and return the table with lineage columns.

    Source order is by micro-batch, then ``file_id`` and ``record_no``. Records with too many fields are written
    to ``overlong_records`` in the same commit.
    """
    stream_source = StreamSource(spark, source, "posting_files", pace)
    warehouse = Warehouse(spark, target)
    warehouse.create_if_absent(
        {STAGING: STAGING_LINEAGE_SCHEMA, OVERLONG: TABLE_SCHEMAS[OVERLONG]}
    )
    extra_columns = {
        name: name
        for name in warehouse.files(STAGING).schema.names
        if name not in STAGING_LINEAGE_SCHEMA.names
    }

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        if not warehouse.has_published(batch):
            records_df = parse_ordered_records(batch_df, _count_staged_files(warehouse))
            warehouse.append(write_records(warehouse, records_df, extra_columns), batch)
        follow_staging(warehouse)

    run_stream(stream_source, warehouse, STAGING, write_batch)
    return read_staging_with_lineage(warehouse).drop("src_ord")


def stream_load_3nf(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Incrementally load the five normalized tables from staged postings that arrive in source order.

    Postings are deduplicated against the ``jobs`` table, so duplicates are ignored however late they arrive.
    """
    stream_source = StreamSource(spark, source, STAGING, pace)
    warehouse = Warehouse(spark, target)
    warehouse.create_if_absent({name: TABLE_SCHEMAS[name] for name in MODEL_TABLES})

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Persist the set of new postings once per batch. Otherwise, a replay that found their jobs already stored
        # would treat them as duplicates and never insert their bridge table rows.
        if not warehouse.has_published(batch):
            postings_df = model.clean_postings(batch_df).drop("job_type_skills")
            warehouse.replace(
                _NEW_POSTINGS_TABLE,
                find_new_rows(postings_df, warehouse.read("jobs"), "job_id"),
                batch,
            )
        insert_new_rows(warehouse, model.normalize(warehouse.read(_NEW_POSTINGS_TABLE)))

    run_stream(stream_source, warehouse, "normalized_tables", write_batch)
    return model.denormalize(warehouse.read).select(
        "job_id",
        "job_via",
        "job_posted_date",
        "company_name",
        "location_string",
        "skills",
    )


def _count_staged_files(warehouse: Warehouse) -> int:
    """Return the number of per-file ``src_ord`` ranges used in staging. The latest load contains the maximum."""
    latest_folders = warehouse.files(STAGING).folders[-1:]
    max_src_ord = (
        warehouse.load(Files(latest_folders, STAGING_LINEAGE_SCHEMA))
        .agg(F.max("src_ord"))
        .first()[0]
        if latest_folders
        else None
    )
    return 0 if max_src_ord is None else max_src_ord // POSITIONS_PER_FILE + 1
