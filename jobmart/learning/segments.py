"""Cluster postings into job market segments by their required skills."""

import logging

from pyspark.ml import Pipeline
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, count, desc, explode, lit, sort_array

from jobmart.functions.aggregates import collect_ordered_list
from jobmart.operators.dedup import top_n_per_key
from jobmart.operators.intermediate import materialize
from jobmart.operators.itemsets import build_weighted_baskets
from jobmart.sources.warehouse import read_tables

log = logging.getLogger(__name__)

_ITERATIONS_PER_SPLIT = 5
_TOP_SKILLS_PER_SEGMENT = 5


def skill_profile_segments(
    spark: SparkSession, source: str, segments: int = 8
) -> DataFrame:
    """Cluster the jobs that have skills using bisecting k-means, and log each segment's size and top skills."""
    jobs, job_skills = read_tables(spark, source, "jobs", "job_skills")
    skill_set = sort_array(collect_set("skill_id"))
    skills_by_job = job_skills.groupBy("job_id").agg(
        skill_set.alias("items"), count("*").alias("skill_count")
    )
    profiles = materialize(skills_by_job.join(jobs, "job_id", "left_semi"))
    if profiles.isEmpty():
        return profiles.select("job_id", "skill_count", lit(0).alias("segment"))

    n_skills = job_skills.select("skill_id").distinct().count()
    vectorizer = CountVectorizer(
        inputCol="items", outputCol="features", binary=True, vocabSize=n_skills
    )
    # Standard k-means seeds centroids from single jobs, leaving clusters empty or with just one very long skill list.
    bisecting_kmeans = BisectingKMeans(
        k=segments,
        weightCol="weight",
        predictionCol="segment",
        maxIter=_ITERATIONS_PER_SPLIT,
        seed=0,
    )
    model = Pipeline(stages=[vectorizer, bisecting_kmeans]).fit(
        materialize(build_weighted_baskets(profiles))
    )
    segmented_jobs = materialize(model.transform(profiles).drop("features"))
    for row in sorted(describe_segments(segmented_jobs).collect()):
        log.info("segment %d has %d jobs; its commonest skills are %s", *row)
    return segmented_jobs.select("job_id", "skill_count", "segment")


def describe_segments(segmented_jobs: DataFrame) -> DataFrame:
    """Return one row per ``segment`` with its number of ``jobs`` and its top ``skills``, most frequent first."""
    segment_sizes = segmented_jobs.groupBy("segment").agg(count("*").alias("jobs"))
    skill_counts = (
        segmented_jobs.select("segment", explode("items").alias("skill"))
        .groupBy("segment", "skill")
        .count()
    )
    top_skills = top_n_per_key(
        skill_counts,
        ["segment"],
        [desc("count"), "skill"],
        _TOP_SKILLS_PER_SEGMENT,
        "place",
    )
    return segment_sizes.join(
        top_skills.groupBy("segment").agg(
            collect_ordered_list("skill", by="place").alias("skills")
        ),
        "segment",
    )
