"""Aggregate tables maintained incrementally from a stream of staged postings.

Postings can arrive years late and must still be counted, so there is no watermark and state is never evicted.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    current_timestamp,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    unhex,
    when,
)

from jobmart.functions.keys import job_id
from jobmart.functions.periods import to_day
from jobmart.functions.text import clean_items, is_blank
from jobmart.operators.checks import FAIL, PASS
from jobmart.operators.dedup import first_per_key
from jobmart.sources.warehouse import Batch, Warehouse, read_table
from jobmart.streaming.runner import DEFAULT_TRIGGER, StreamSource, Pace, run_stream

Transform = Callable[[DataFrame], DataFrame]


def stream_daily_postings(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain ``daily_postings``: counts of scraped rows and distinct postings per posting day and country."""
    stream_source = StreamSource(spark, source, "staging_jobs", pace)
    aggregation = PostingAggregation(
        ["posted_day", "job_country"], {"scraped_rows": count("*")}
    )

    def compute_updates(df: DataFrame) -> DataFrame:
        return aggregation.changes(
            df.withColumn("posted_day", to_day("job_posted_date"))
        )

    return _maintain_aggregate_table(
        stream_source,
        Warehouse(spark, target),
        "daily_postings",
        compute_updates,
        aggregation.totals,
    )


def stream_quality_monitor(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain ``board_quality``: counts of blank titles, missing dates and duplicate postings per job board."""
    stream_source = StreamSource(spark, source, "staging_jobs", pace)
    counters = {
        "scraped_rows": count("*"),
        "blank_titles": count_if(is_blank("job_title")),
        "undated_rows": count_if(isnull("job_posted_date")),
    }
    aggregation = PostingAggregation(["job_via"], counters)

    def merge_with_status(updates_df: DataFrame) -> DataFrame:
        duplicate_count = col("scraped_rows") - col("postings")
        status = when(duplicate_count > 0, FAIL).otherwise(PASS)
        return aggregation.totals(updates_df).withColumns(
            {"duplicate_rows": duplicate_count, "status": status}
        )

    return _maintain_aggregate_table(
        stream_source,
        Warehouse(spark, target),
        "board_quality",
        aggregation.changes,
        merge_with_status,
    ).drop("postings")


def stream_skill_demand(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain ``skill_demand``: row count and date range per skill, flagging those not yet in ``skills``."""
    stream_source = StreamSource(spark, source, "staging_jobs", pace)

    def aggregate_by_skill(df: DataFrame) -> DataFrame:
        exploded_df = df.withColumn("skill", explode(clean_items("job_skills")))
        return exploded_df.groupBy("skill").agg(
            count("*").alias("scraped_rows"),
            F.min("job_posted_date").alias("first_posted"),
            F.max("job_posted_date").alias("last_posted"),
        )

    def merge_and_flag_new_skills(updates_df: DataFrame) -> DataFrame:
        latest_df = first_per_key(updates_df, ["skill"], [desc("scraped_rows")])
        # Re-read the table for each batch so that a skill is no longer flagged as new once it has been loaded.
        known_skills_df = (
            read_table(spark, source, "skills")
            .select("skill", lit(False).alias("is_new"))
            .distinct()
        )
        return latest_df.join(known_skills_df, "skill", "left").fillna(True, "is_new")

    return _maintain_aggregate_table(
        stream_source,
        Warehouse(spark, target),
        "skill_demand",
        aggregate_by_skill,
        merge_and_flag_new_skills,
    )


@dataclass(frozen=True)
class PostingAggregation:
    """Running ``counters`` per group, with an exact distinct count of ``postings``.

    Structured Streaming does not support distinct aggregations, and ``dropDuplicates`` would shuffle all duplicates
    of a posting to one task. A regular aggregation combines them before the shuffle instead. It keeps one state row
    per group and posting, plus one with a null posting for the group's totals.
    """

    groups: Sequence[str]
    counters: Mapping[str, Column]

    def changes(self, df: DataFrame) -> DataFrame:
        """Return a stream of updated counters, in which ``postings`` is 1 for each posting new to its group."""
        posting_key = explode(array(unhex(job_id()), lit(None)))
        # current_timestamp() is constant within a micro-batch, even on replay, so it identifies the batch.
        timestamped_df = df.withColumn("posting", posting_key).withColumn(
            "batch_time", current_timestamp()
        )
        is_new = isnotnull("posting") & (F.min("batch_time") == F.max("batch_time"))
        agg_exprs = [counter.alias(name) for name, counter in self.counters.items()]
        grouped = timestamped_df.groupBy(*self.groups, "posting")
        return grouped.agg(*agg_exprs, is_new.cast("bigint").alias("postings")).drop(
            "posting"
        )

    def totals(self, updates_df: DataFrame) -> DataFrame:
        """Merge updates and previous totals into one row per group. Counters are monotonic, so the max is current."""
        max_exprs = [F.max(name).alias(name) for name in self.counters]
        return updates_df.groupBy(*self.groups).agg(
            *max_exprs, F.sum("postings").alias("postings")
        )


def _maintain_aggregate_table(
    stream_source: StreamSource,
    warehouse: Warehouse,
    table: str,
    compute_updates: Transform,
    merge: Transform,
) -> DataFrame:
    """Overwrite a table after each micro-batch with ``merge`` applied to the union of its rows and the updates."""
    if not warehouse.has(table):
        empty_updates_df = warehouse.spark.createDataFrame(
            [], compute_updates(stream_source.stream()).schema
        )
        warehouse.create_if_absent({table: merge(empty_updates_df).schema})

    def write_batch(updates_df: DataFrame, batch: Batch) -> None:
        if warehouse.has_published(batch):
            # The batch is already committed, but it must still be evaluated for the state store to advance.
            updates_df.write.format("noop").mode("append").save()
        else:
            warehouse.replace(
                table,
                merge(
                    updates_df.unionByName(
                        warehouse.read(table).select(*updates_df.columns)
                    )
                ),
                batch,
            )

    run_stream(stream_source, warehouse, table, write_batch, compute_updates)
    return warehouse.read(table)
