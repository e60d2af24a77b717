"""Quality classifier using gradient-boosted trees over document-level text statistics."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.llm.boosted_trees import Forest, fit_forest
from jobmart.llm.corpus import map_texts, sample_by_id, score_text_column, with_texts
from jobmart.llm.text_statistics import STATISTICS, compute_text_statistics


class QualityModel(NamedTuple):
    """Tree ensemble over ``STATISTICS``. It is only a few tens of kilobytes and is serialized with each task."""

    forest: Forest

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality. Empty texts are scored with all-zero features."""
        return self.forest.predict(compute_text_statistics(texts))

    def score(self, column: str = "text") -> Column:
        """Apply ``predict`` to a text column without a shuffle."""
        return score_text_column(self.predict, column)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 50_000
) -> QualityModel:
    """Train on ``labels``, which must have at most one binary ``label`` per ``doc_id``, as ``clean_labels`` ensures.

    Executors compute features for at most ``max_labelled`` documents, and only those are collected to the driver.
    Training documents are deduplicated by id. With no labelled documents, every score is 0.5.
    """

    def extract_features(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.FixedSizeListArray.from_arrays(
                compute_text_statistics(texts).ravel(), len(STATISTICS)
            )
        ]

    sample = with_texts(
        sample_by_id(labels.select("doc_id", "label"), max_labelled), docs
    )
    features = map_texts(sample, extract_features, "statistics array<double>")
    train_table = (
        features.groupBy("doc_id", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        train_table["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )
    return QualityModel(fit_forest(feature_matrix, train_table["label"].to_numpy()))
