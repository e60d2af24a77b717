"""Shared helpers for the ML jobs: train/test split, title tokenization and model persistence."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, lower, regexp_extract_all, when

from jobmart.sources.warehouse import Files, Warehouse

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"


def subset(is_labelled: Column) -> Column:
    """Assign each job to the train, test or unlabelled subset.

    Job ids are hashes, so splitting on the first hex digit gives an unbiased 25% holdout that is stable as data grows.
    """
    return when(
        is_labelled, when(col("job_id").rlike("^[0-3]"), TEST).otherwise(TRAIN)
    ).otherwise(UNLABELLED)


def tokenize_title() -> Column:
    """Tokenize ``job_title`` into lowercase words. Digits are dropped because they are mostly listing numbers."""
    return regexp_extract_all(lower(coalesce("job_title", lit(""))), lit(r"\p{L}+"), 0)


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    """Save a model and publish it as the current version of ``name``."""
    folder = warehouse.new_folder(name)
    model.save(folder)
    warehouse.publish({name: Files((folder,), format="model")})


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the current version of the named model."""
    return PipelineModel.load(warehouse.files(name).folders[0])
