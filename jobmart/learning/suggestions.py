"""Recommend skills that are likely missing from a posting."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from jobmart.operators.intermediate import materialize
from jobmart.operators.recommend import Recommender
from jobmart.sources.warehouse import read_table

log = logging.getLogger(__name__)

# Minimum number of skill links a job needs for one to be held out for evaluation.
MIN_LINKS_FOR_HOLDOUT = 3


def suggest_missing_skills(
    spark: SparkSession, source: str, limit: int = 5
) -> DataFrame:
    """Hold out one skill link per eligible job, train on the rest, and recommend missing skills for those jobs.

    Logs the hit rate on the held-out skills alongside a popularity baseline.
    """
    jobs = materialize(hold_out_one_skill(read_table(spark, source, "job_skills")))
    recommender = Recommender.learn(jobs.withColumn("weight", lit(1)))
    test_df = jobs.where("hidden IS NOT NULL")

    suggestions = materialize(recommender.suggest(test_df, "job_id", limit))
    (max_basket_size,) = suggestions.agg(zeroifnull(F.max(size("items")))).first()
    eval_df = suggestions.withColumn(
        "baseline", recommender.by_popularity_alone(limit, max_basket_size)
    )
    hit_rates = (
        avg(array_contains(name, col("hidden")).cast("int"))
        for name in ("suggestions", "baseline")
    )
    log.info(
        "hit rate: %s; suggesting the commonest skills: %s",
        *eval_df.agg(*hit_rates).first()
    )
    ranked_suggestions = suggestions.select(
        "job_id", posexplode("suggestions").alias("place", "skill_id")
    )
    return ranked_suggestions.select(
        "job_id", (col("place") + 1).alias("suggestion_rank"), "skill_id"
    )


def hold_out_one_skill(job_skills: DataFrame) -> DataFrame:
    """Split each job's skills into training ``items`` and, given enough links, the ``hidden`` one (lowest link id)."""
    link_counts = job_skills.groupBy("job_id", "skill_id").agg(
        F.min("id").alias("id"), count("*").alias("links")
    )
    jobs = link_counts.groupBy("job_id").agg(
        sort_array(collect_list("skill_id")).alias("items"),
        when(
            F.sum("links") >= MIN_LINKS_FOR_HOLDOUT,
            F.min(struct("id", "skill_id", "links")),
        ).alias("hidden"),
    )
    # Only one link is held out, so a skill with duplicate links stays in the training items.
    train_items = when(
        col("hidden.links") == 1, array_remove("items", col("hidden.skill_id"))
    )
    return jobs.select(
        "job_id",
        coalesce(train_items, "items").alias("items"),
        col("hidden.skill_id").alias("hidden"),
    )
