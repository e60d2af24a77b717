"""End-to-end streaming pipeline in which each stage reads the stored output of its upstream stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from jobmart.functions.periods import to_day
from jobmart.operators.joins import join_dimension
from jobmart.plans import model
from jobmart.plans.ingest import read_staging_with_lineage
from jobmart.schemas import RECORD_KEY
from jobmart.session import run_concurrently
from jobmart.sources.warehouse import Warehouse
from jobmart.streaming.live_figures import stream_daily_postings
from jobmart.streaming.loading import stream_ingest_staging, stream_load_3nf
from jobmart.streaming.runner import DEFAULT_TRIGGER, Pace


def stream_files_to_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Stream incoming CSV files through staging into the five normalized tables and the daily counts.

    Each stage has its own checkpoint and can stop and resume independently. Returns every job with its source record
    key and the counts for its posting day and country.
    """
    root = str(Warehouse(spark, target).root)
    stream_ingest_staging(spark, source, root, Pace(pace.files_per_batch))
    source_by_stage = {stream_load_3nf: root, stream_daily_postings: root}
    if pace.every:
        source_by_stage[stream_ingest_staging] = source
    results = run_concurrently(
        spark,
        lambda stage: stage(spark, source_by_stage[stage], root, pace),
        source_by_stage,
    )

    # A struct join key makes the join null-safe on day and country.
    join_key = struct("posted_day", "job_country").alias("day")
    daily_counts_df = results[stream_daily_postings].select(
        join_key, "scraped_rows", "postings"
    )
    deduplicated_df = model.deduplicate_postings(
        read_staging_with_lineage(Warehouse(spark, root))
    )
    lineage_df = deduplicated_df.withColumn(
        "posted_day", to_day("job_posted_date")
    ).select("job_id", *RECORD_KEY, join_key)
    enriched_df = join_dimension(
        lineage_df,
        daily_counts_df.toDF("day", "day_scraped_rows", "day_postings"),
        "day",
        spread_by="job_id",
    )

    jobs_df = results[stream_load_3nf]
    output_cols = (
        "job_id",
        *RECORD_KEY,
        *jobs_df.columns[1:],
        "day_scraped_rows",
        "day_postings",
    )
    return jobs_df.join(enriched_df, "job_id").select(*output_cols)
