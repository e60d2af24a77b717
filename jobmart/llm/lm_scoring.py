"""Score documents by their likelihood under language models trained on the corpus itself."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, log10, zeroifnull

from jobmart.llm.arrays import Ragged, find_words, hash_strings
from jobmart.llm.context_tree import (
    extract_byte_ngrams,
    validate_depth,
    compute_code_lengths,
)
from jobmart.llm.corpus import select_keyed_texts
from jobmart.llm.feature_sums import MAX_BROADCAST_KEYS, count_features, sum_weights
from jobmart.operators.intermediate import materialize

_SMOOTHING = 0.1
# Words never contain spaces, so this token cannot collide with one.
_END_TOKEN = "end of text"


def score_documents(
    docs: DataFrame,
    learn_from: Column,
    depth: int = 4,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Score all documents with models trained on the rows where ``learn_from`` is true. ASCII case is ignored.

    ``score`` is the log10 probability of a text's bytes and end marker under context-tree weighting with ``depth``
    bytes of context, and ``bits_per_byte`` expresses it as a code length. Scoring does not update the model.

    ``base_score`` is the baseline: the log10 probability of the words and an end token under a unigram model with
    additive smoothing of 0.1. ``n_known`` is the number of the ``n_tokens`` that occur among the ``train_tokens``.

    The texts are scanned twice and never shuffled. Counts are not pruned; ``max_broadcast_keys`` only controls how
    many are broadcast rather than joined. An empty text is scored on its end marker alone, duplicate rows each count
    in training, and with an empty training set every byte costs eight bits.
    """
    validate_depth(depth)
    extractors = {
        "tokens": _extract_tokens,
        "grams": partial(_extract_ngrams, depth=depth),
    }
    texts = select_keyed_texts(docs, coalesce(learn_from, lit(False)).alias("counted"))
    counts = materialize(count_features(texts, extractors))

    vocabulary = counts.where("kind = 'tokens' AND count > 0")
    train_tokens, vocabulary_size = vocabulary.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    smoothed_total = train_tokens + _SMOOTHING * (vocabulary_size + 1)
    weights = {
        "tokens": vocabulary.withColumn(
            "weight", log10((col("count") + _SMOOTHING) / smoothed_total)
        ),
        "grams": materialize(
            compute_code_lengths(counts.where("kind = 'grams'"), depth)
        ).withColumnRenamed("bits", "weight"),
    }

    n_unknown = col("tokens.features") - col("tokens.weighted")
    return sum_weights(
        texts.drop("counted"), extractors, weights, max_broadcast_keys
    ).select(
        "row.doc_id",
        col("tokens.features").alias("n_tokens"),
        col("tokens.weighted").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (
            col("tokens.total") + n_unknown * math.log10(_SMOOTHING / smoothed_total)
        ).alias("base_score"),
        (-col("grams.total") * math.log10(2)).alias("score"),
        (col("grams.total") / col("grams.features")).alias("bits_per_byte"),
    )


def _extract_tokens(texts: pa.Array) -> Ragged:
    words = find_words(pc.ascii_lower(texts)).hashes()
    tokens = np.insert(
        words.values, words.offsets[1:], hash_strings(pa.array([_END_TOKEN]))
    )
    return Ragged(tokens, words.offsets + np.arange(len(words) + 1))


def _extract_ngrams(texts: pa.Array, depth: int) -> Ragged:
    return extract_byte_ngrams(pc.ascii_lower(texts), depth)
