"""Estimate annual salaries with a regression model trained on the postings that include one."""

import logging
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    concat,
    concat_ws,
    count,
    exp,
    flatten,
    greatest,
    least,
    lit,
    percentile_approx,
    stddev_pop,
    transform,
)

from jobmart.functions.text import null_to_empty_list
from jobmart.learning.training import (
    TEST,
    TRAIN,
    load_model,
    save_model,
    subset,
    tokenize_title,
)
from jobmart.operators.intermediate import materialize
from jobmart.operators.itemsets import collect_item_sets
from jobmart.plans.model import clean_postings, job_skills_of
from jobmart.schemas import FLAG_COLUMNS, MONEY
from jobmart.sources.warehouse import Warehouse, read_table, read_tables

log = logging.getLogger(__name__)

SALARY_MODEL = "salary_model"

_CATEGORICAL_COLUMNS = (
    "job_title_short",
    "search_location",
    "job_schedule_type",
    *FLAG_COLUMNS,
)
# The hash space is small enough to solve the regression exactly in one pass over the jobs. Each term is hashed
# to several features, so two terms that collide on one can still have different effects.
_NUM_FEATURES = 1_024
_FEATURES_PER_TERM = 3
# Regularization strength as a pseudo-count: each term is shrunk as if this many extra jobs showed zero effect.
_PRIOR_JOBS = 4.0
# Salaries outside these quantiles are mostly data entry errors, and are winsorized before training.
_LOW_SHARE, _HIGH_SHARE = 0.005, 0.995
_LOG_PAY_RANGE = (
    math.log(10.0**-MONEY.scale),
    math.log(10.0 ** (MONEY.precision - MONEY.scale)),
)


def salary_estimates(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Train a model on role, title, country, flags and skills, save it, and estimate every job's annual salary."""
    terms_df = _with_terms(*read_tables(spark, source, "jobs", "job_skills"))
    salary = col("salary_year_avg").cast("double")
    jobs = materialize(
        terms_df.select(
            "job_id",
            "terms",
            salary.alias("salary"),
            subset(salary > 0).alias("subset"),
        )
    )

    train_df = jobs.where(col("subset") == TRAIN)
    n_examples, quantiles = train_df.agg(
        count("*"), percentile_approx("salary", [_LOW_SHARE, 0.5, _HIGH_SHARE])
    ).first()
    if not n_examples:
        log.warning("no job has a salary to learn from")
        return jobs.select(
            "job_id", "subset", lit(None).cast("double").alias("estimated_salary")
        )

    low, median, high = quantiles
    model = _train_ridge_model(
        train_df.withColumn("label", F.log(_clamp(col("salary"), low, high))),
        n_examples,
    )
    save_model(Warehouse(spark, target), SALARY_MODEL, model)
    predictions = _with_estimated_salary(jobs, model)
    _log_test_error(predictions.where(col("subset") == TEST), median)
    return predictions.select("job_id", "subset", "estimated_salary")


def estimate_delivery(spark: SparkSession, source: str, models: str) -> DataFrame:
    """Estimate the salary of every staged posting using the model saved in ``models``, without retraining."""
    postings = clean_postings(read_table(spark, source, "staging_jobs"))
    model = load_model(Warehouse(spark, models), SALARY_MODEL)
    return _with_estimated_salary(
        _with_terms(postings, job_skills_of(postings)), model
    ).select("job_id", "estimated_salary")


def _with_terms(jobs: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Add ``terms``: several salted copies of each categorical value, title token and skill, for feature hashing."""
    categorical_terms = array(
        *(
            concat_ws("=", lit(name), col(name).cast("string"))
            for name in _CATEGORICAL_COLUMNS
        )
    )
    jobs_with_skills = jobs.join(
        collect_item_sets(job_skills, "job_id", "skill_id"), "job_id", "left"
    )
    terms = array_distinct(
        concat(categorical_terms, tokenize_title(), null_to_empty_list("items"))
    )
    salts = [lit(f"#{i}") for i in range(_FEATURES_PER_TERM)]
    salted_terms = transform(
        terms, lambda term: array(*(concat(term, salt) for salt in salts))
    )
    return jobs_with_skills.withColumn("terms", flatten(salted_terms))


def _train_ridge_model(train_df: DataFrame, n_examples: int) -> PipelineModel:
    """Fit ridge regression on log salary, so each term has a multiplicative effect."""
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES
    )
    label_stddev = train_df.agg(stddev_pop("label")).first()[0]
    # Spark divides the penalty by the label's standard deviation, and the loss by the number of rows.
    reg_param = _PRIOR_JOBS * _FEATURES_PER_TERM * label_stddev / n_examples
    regression = LinearRegression(
        solver="normal", standardization=False, regParam=reg_param
    )
    return Pipeline(stages=[hashing_tf, regression]).fit(train_df)


def _with_estimated_salary(jobs: DataFrame, model: PipelineModel) -> DataFrame:
    return model.transform(jobs).withColumn(
        "estimated_salary", exp(_clamp(col("prediction"), *_LOG_PAY_RANGE))
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def _log_test_error(test_df: DataFrame, median: float) -> None:
    mae_exprs = [
        avg(F.abs(col("salary") - prediction))
        for prediction in (col("estimated_salary"), lit(median))
    ]
    log.info(
        "mean absolute test error: %s; always answering the median: %s",
        *test_df.agg(*mae_exprs).first(),
    )
