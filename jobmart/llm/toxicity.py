"""A toxicity classifier trained with positive-unlabelled (PU) learning, so it needs no labelled negatives."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    log,
    pmod,
    try_divide,
    xxhash64,
    zeroifnull,
)

from jobmart.llm.arrays import (
    ALPHANUMERIC,
    Ragged,
    find_words,
    hash_spans,
    mix64,
    lengths_to_offsets,
)
from jobmart.llm.corpus import (
    map_texts,
    sample_by_id,
    score_text_column,
    with_texts,
    replace_unicode_punctuation,
)
from jobmart.llm.pu_learning import LinearModel, fit_positive_unlabelled
from jobmart.operators.intermediate import materialize

# Prefix stemming covers a word's inflected and misspelt forms, most of which never appear in the samples.
_STEM_LENGTH_BYTES = 5
# A term gets a dedicated feature if the log-likelihood ratio of its overrepresentation in positives reaches this.
_MIN_LOG_LIKELIHOOD_RATIO = 4.0
# In a large sample even common topic words are statistically significant, so a term also needs this much lift.
_MIN_LIFT = 3.0
# A feature's L2 penalty is this value divided by its evidence, so spurious correlations get small weights.
_L2_PENALTY = 0.1
# All other terms are hashed into buckets. A long text has thousands, so a stronger L2 penalty keeps their sum small.
_BUCKETS, _BUCKET_RIDGE = 1 << 20, 10.0
_MIN_SHARE = 1e-4
_SAMPLES = ("positive", "unlabelled")


class ToxicityModel(NamedTuple):
    """A linear model with weights for the word and stem hashes in ``terms``, then hash buckets for all other terms.

    Features are binary and not normalized by text length, so surrounding non-toxic text does not dilute an insult.
    """

    terms: pd.Index
    linear: LinearModel

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Score each text from 0 to 1, where above 0.5 means toxic. An empty text gets the lowest possible score."""
        return self.linear.predict(_features(texts, self.terms))

    def score(self, column: str = "text") -> Column:
        """Apply ``predict`` to a text column, without a shuffle."""
        return score_text_column(self.predict, column)


def fit_toxicity_model(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    max_positives: int = 20_000,
    max_unlabelled: int = 60_000,
    max_terms: int = 10_000,
) -> ToxicityModel:
    """Fit a model using documents whose ``doc_id`` is in ``toxic_ids`` as positives and all ``docs`` as unlabelled.

    ``prior`` is the fraction of toxic documents in ``docs``. The two samples contain at most ``max_positives`` and
    ``max_unlabelled`` ids. Feature selection runs in Spark over all their terms. Up to ``max_terms`` terms that are
    significantly more frequent in the positives get dedicated features, and the rest are hashed into a fixed-width
    vector. Features with weaker evidence are regularized more strongly. Identical texts are deduplicated so that
    frequently copied ones are not overweighted. If there are no positives, the model predicts the prior for every text.
    """
    prior = min(max(prior, _MIN_SHARE), 1 - _MIN_SHARE)
    positives = sample_by_id(toxic_ids.select("doc_id"), max_positives).withColumn(
        "positive", lit(1)
    )
    unlabelled = sample_by_id(docs.select("doc_id"), max_unlabelled).withColumn(
        "unlabelled", lit(1)
    )
    flag_aggs, count_aggs = (
        [zeroifnull(agg_fn(name)).alias(name) for name in _SAMPLES]
        for agg_fn in (F.max, F.sum)
    )

    ids = (
        positives.unionByName(unlabelled, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(*flag_aggs)
    )
    sample = materialize(with_texts(ids, docs).groupBy("text").agg(*flag_aggs))
    sizes = sample.agg(*count_aggs).first()
    if not all(sizes):
        return ToxicityModel(
            pd.Index([], np.int64),
            LinearModel(np.zeros(_BUCKETS), np.log(prior / (1 - prior))),
        )

    doc_terms = map_texts(
        sample, lambda texts: [_extract_terms(texts).to_arrow()], "terms array<long>"
    )
    frequencies = materialize(
        doc_terms.withColumn("term", explode("terms")).groupBy("term").agg(*count_aggs)
    )
    # A term's lift cannot exceed 1 / prior.
    min_lift = min(_MIN_LIFT, (1 + 1 / prior) / 2)
    lift = try_divide(
        col("positive") * sizes.unlabelled, col("unlabelled") * sizes.positive
    )
    metrics = {
        "evidence": _log_likelihood_ratio(*sizes),
        "lift": least(lift, lit(min_lift)),
    }
    significant_terms = (
        frequencies.withColumns(metrics)
        .where(col("lift") >= min_lift)
        .where(f"evidence >= {_MIN_LOG_LIKELIHOOD_RATIO}")
    )
    top_terms = significant_terms.orderBy(desc("evidence"), "term").limit(max_terms)
    other_terms = frequencies.join(broadcast(top_terms), "term", "left_anti")
    buckets = (
        other_terms.groupBy(pmod("term", lit(_BUCKETS)).alias("bucket"))
        .agg(*count_aggs)
        .withColumns(metrics)
    )
    # A bucket's evidence has full weight at ``min_lift`` and decays to zero as its lift approaches 1.
    scaled_evidence = col("evidence") * ((col("lift") - 1) / (min_lift - 1)) ** 2
    term_table = top_terms.toArrow()
    bucket_table = (
        buckets.where("lift > 1")
        .select("bucket", scaled_evidence.alias("evidence"))
        .toArrow()
    )
    terms = pd.Index(term_table["term"].to_numpy())
    inverse_l2 = np.append(
        term_table["evidence"].to_numpy() / _L2_PENALTY, np.zeros(_BUCKETS)
    )
    inverse_l2[len(terms) + bucket_table["bucket"].to_numpy()] = (
        bucket_table["evidence"].to_numpy() / _BUCKET_RIDGE
    )
    return ToxicityModel(terms, _fit_weights(sample, terms, inverse_l2, prior))


def _fit_weights(
    sample: DataFrame, terms: pd.Index, inverse_l2: np.ndarray, prior: float
) -> LinearModel:
    """Fit with an L2 penalty of 1 / ``inverse_l2``: infinite (weight 0) for features no more frequent in positives."""
    active = pd.Index(np.flatnonzero(inverse_l2 > 0))

    def extract_active_features(texts: pa.Array) -> list[pa.Array]:
        features = _features(texts, terms)
        indices = active.get_indexer(features.values)
        return [features.with_values(indices).where(indices >= 0).to_arrow()]

    features_df = map_texts(sample, extract_active_features, "features array<int>")
    table = features_df.withColumn("order", xxhash64(*features_df.columns)).toArrow()
    order = np.argsort(table["order"].to_numpy())
    # The rows are views, so the features are copied only once: in sorted order, as the fastest dtype for indexing.
    rows = [row.values.to_numpy() for row in table["features"]]
    rows = [rows[index] for index in order]
    examples = Ragged(
        np.concatenate(rows, dtype=np.intp),
        lengths_to_offsets([len(row) for row in rows]),
    )
    sample_counts = (table[name].to_numpy()[order] for name in _SAMPLES)
    fitted = fit_positive_unlabelled(
        examples, *sample_counts, prior, 1 / inverse_l2[active]
    )
    weights = np.zeros(len(inverse_l2))
    weights[active] = fitted.weights
    return LinearModel(weights, fitted.bias)


def _extract_terms(texts: pa.Array) -> Ragged:
    words = find_words(pc.utf8_lower(replace_unicode_punctuation(texts)), ALPHANUMERIC)
    stems = hash_spans(
        words.text.values,
        words.starts,
        np.minimum(words.ends, words.starts + _STEM_LENGTH_BYTES),
    )
    return Ragged(
        np.column_stack([words.hashes().values, mix64(stems)]).ravel(),
        2 * words.offsets,
    ).distinct()


def _features(texts: pa.Array, terms: pd.Index) -> Ragged:
    doc_terms = _extract_terms(texts)
    hashes = doc_terms.values.view(np.int64)
    term_indices = terms.get_indexer(hashes)
    return doc_terms.with_values(
        np.where(term_indices >= 0, term_indices, len(terms) + hashes % _BUCKETS)
    )


def _log_likelihood_ratio(n_positive: int, n_unlabelled: int) -> Column:
    """Compute the log-likelihood ratio of a term's counts against the hypothesis of equal rates in both samples."""

    def compute_contribution(count: Column, sample_size: int) -> Column:
        expected = (
            (col("positive") + col("unlabelled"))
            * sample_size
            / (n_positive + n_unlabelled)
        )
        return count * log(greatest(count, lit(1)) / expected)

    return compute_contribution(col("positive"), n_positive) + compute_contribution(
        col("unlabelled"), n_unlabelled
    )
