"""Gap-based sessionization of events per key."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, struct

from jobmart.functions.periods import interval, time_slot


def sessionize_events(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Return one row per session: the keys, ``first_id``, ``events``, ``first_time`` and ``last_time``.

    A session continues while consecutive events are at most ``max_gap`` apart. Events in the same time bucket
    of that length always share a session, so they are pre-aggregated before the shuffle. The window then
    processes one row per time bucket, regardless of how many events a key has.
    """
    buckets = events.groupBy(*keys, time_slot(time_col, max_gap).alias("slot")).agg(
        F.min(struct(col(time_col).alias("time"), col(id_col).alias("id"))).alias(
            "first"
        ),
        F.max(time_col).alias("last_time"),
        count("*").alias("events"),
    )
    window = Window.partitionBy(*keys).orderBy("slot")
    gap = col("first.time") - lag("last_time").over(window)
    flagged = buckets.withColumn("starts_run", gap > interval(max_gap))
    sessions = (
        flagged.withColumn("run", count_if("starts_run").over(window))
        .groupBy(*keys, "run")
        .agg(
            F.min("first").alias("first"),
            F.max("last_time").alias("last_time"),
            F.sum("events").alias("events"),
        )
    )
    return sessions.select(
        *keys,
        col("first.id").alias("first_id"),
        "events",
        col("first.time").alias("first_time"),
        "last_time"
    )
