"""Classify postings into standard roles from their scraped titles."""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_prepend,
    avg,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    isnotnull,
    lit,
    zip_with,
)

from jobmart.learning.training import (
    TEST,
    TRAIN,
    load_model,
    save_model,
    subset,
    tokenize_title,
)
from jobmart.operators.intermediate import materialize, repartition_small_input
from jobmart.sources.warehouse import Warehouse, read_table

log = logging.getLogger(__name__)

ROLE_MODEL = "role_model"
# The hash space is this multiple of the vocabulary size, up to _MAX_FEATURES; past that cap, collisions increase.
_FEATURES_PER_TERM = 16
_MAX_FEATURES = 2**20
_SMOOTHING = 0.1


def role_from_title(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Train a role classifier on job titles, save the model, and predict a role for every job."""
    jobs = repartition_small_input(read_table(spark, source, "jobs")).withColumn(
        "subset", subset(isnotnull("job_title_short"))
    )
    train_df = jobs.where(col("subset") == TRAIN)
    majority_row = (
        train_df.groupBy("job_title_short")
        .count()
        .orderBy(desc("count"), "job_title_short")
        .first()
    )
    if majority_row is None:
        log.warning("no job has a role to learn from")
        return jobs.select(
            "job_id", "subset", lit(None).cast("string").alias("predicted_role")
        )

    model = train_role_model(train_df)
    save_model(Warehouse(spark, target), ROLE_MODEL, model)
    predictions = with_predicted_role(jobs, model)
    _log_accuracy(
        predictions.where(col("subset") == TEST), majority_row.job_title_short
    )
    return predictions.select("job_id", "subset", "predicted_role")


def label_delivery(spark: SparkSession, source: str, models: str) -> DataFrame:
    """Predict a role for every staged row using the model saved in ``models``, without retraining."""
    model = load_model(Warehouse(spark, models), ROLE_MODEL)
    return with_predicted_role(read_table(spark, source, "staging_jobs"), model).select(
        "src_ord", "predicted_role"
    )


def train_role_model(train_df: DataFrame) -> PipelineModel:
    """Fit naive Bayes on title unigrams and bigrams. Duplicate examples are aggregated into one weighted row."""
    example_counts = train_df.groupBy(
        tokenize_title().alias("words"), "job_title_short"
    ).count()
    weighted_examples = materialize(
        example_counts.select(
            _unigrams_and_bigrams("words"), "job_title_short", "count"
        )
    )

    n_terms = 1 + weighted_examples.select(explode("terms")).distinct().count()
    n_features = min(_FEATURES_PER_TERM * n_terms, _MAX_FEATURES)
    stages = [
        HashingTF(
            inputCol="terms", outputCol="features", binary=True, numFeatures=n_features
        ),
        StringIndexer(
            inputCol="job_title_short", outputCol="label", stringOrderType="alphabetAsc"
        ),
        NaiveBayes(weightCol="count", smoothing=_SMOOTHING * n_terms / n_features),
    ]
    hashing_tf, label_indexer, classifier = (
        Pipeline(stages=stages).fit(weighted_examples).stages
    )
    label_converter = IndexToString(
        inputCol="prediction",
        outputCol="predicted_role",
        labels=label_indexer.labelsArray[0],
    )
    return PipelineModel(
        [
            hashing_tf,
            classifier.setRawPredictionCol("").setProbabilityCol(""),
            label_converter,
        ]
    )


def with_predicted_role(postings: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_role`` to any DataFrame with a ``job_title`` column."""
    terms_df = postings.withColumn("words", tokenize_title()).select(
        "*", _unigrams_and_bigrams("words")
    )
    return model.transform(terms_df).select(*postings.columns, "predicted_role")


def _unigrams_and_bigrams(tokens_col: str) -> Column:
    """Return unigrams and bigrams. A start token is paired with the first word, which is often the seniority."""
    previous_tokens = array_prepend(tokens_col, "^")
    bigrams = zip_with(
        previous_tokens, tokens_col, lambda first, second: concat_ws(" ", first, second)
    )
    return concat(tokens_col, bigrams).alias("terms")


def _log_accuracy(test_df: DataFrame, majority_role: str) -> None:
    label = col("job_title_short")
    accuracies = [
        avg((label == prediction).cast("int"))
        for prediction in (col("predicted_role"), lit(majority_role))
    ]
    log.info(
        "test accuracy: %s; always answering the commonest role: %s",
        *test_df.agg(*accuracies).first()
    )
