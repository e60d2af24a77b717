"""Corpus-wide feature counts and per-document weight sums, for vocabularies of any size.

A feature is a 64-bit key of a given ``kind``, such as a word hash. An extractor returns the features of each text.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    log2,
    size,
    struct,
    zeroifnull,
)

from jobmart.llm.arrays import Ragged
from jobmart.llm.corpus import iter_chunks, map_texts, configure_workers
from jobmart.operators.intermediate import materialize

Extractors = Mapping[str, Callable[[pa.Array], Ragged]]

MAX_BROADCAST_KEYS = 1 << 20
_MAX_BUFFERED_COUNTS = 1 << 20


def count_features(texts: DataFrame, extractors: Extractors) -> DataFrame:
    """Return ``(kind, key, count)`` for every feature in ``text``, counting only rows where ``counted`` is true.

    Features that occur only in other rows get a count of 0. Tasks pre-aggregate in bounded memory before the shuffle.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = [_CountBuffer(kind) for kind in extractors]
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                row_mask = batch["counted"][chunk].to_numpy(zero_copy_only=False)
                for buffer in buffers:
                    features = extractors[buffer.kind](batch["text"][chunk])
                    feature_mask = np.repeat(row_mask, features.lengths)
                    yield from buffer.add(features.values[feature_mask], 1)
                    yield from buffer.add(features.values[~feature_mask], 0)
        yield from (buffer.drain() for buffer in buffers)

    configure_workers(texts.sparkSession)
    partial_counts = texts.select("text", "counted").mapInArrow(
        count_batches, "kind string, key long, count long"
    )
    return partial_counts.groupBy("kind", "key").agg(F.sum("count").alias("count"))


def sum_weights(
    texts: DataFrame,
    extractors: Extractors,
    weights: Mapping[str, DataFrame],
    max_broadcast_keys: int,
) -> DataFrame:
    """Replace the ``text`` column with one ``(features, weighted, total)`` struct per kind.

    The fields are the feature count, the number of features that have a weight, and the sum of those weights.
    ``texts`` must have a ``row`` key, and ``weights`` maps each kind to a materialized ``(key, count, weight)`` table.
    Up to ``max_broadcast_keys`` of the most frequent keys are broadcast and looked up map-side. Only the remaining
    keys are joined, which avoids skew from hot keys.
    """
    top_weights = {
        kind: _collect_top_weights(weights[kind], max_broadcast_keys)
        for kind in extractors
    }
    broadcast_weights = texts.sparkSession.sparkContext.broadcast(top_weights)

    def look_up_weights(batch: pa.Array) -> Iterator:
        for kind, extract in extractors.items():
            features = extract(batch)
            lookup = broadcast_weights.value[kind]
            indices = lookup.index.get_indexer(features.values.view(np.int64))
            matched = features.with_values(indices).where(indices >= 0)
            yield features.lengths
            yield matched.with_values(lookup.to_numpy()[matched.values]).reduce()
            yield features.where(indices < 0).to_arrow()

    schema = ", ".join(
        f"{kind}_features long, {kind}_total double, {kind}_rare array<long>"
        for kind in extractors
    )
    partial_sums = materialize(map_texts(texts, look_up_weights, schema))
    result = partial_sums.withColumns(
        {f"{kind}_rare": size(f"{kind}_rare") for kind in extractors}
    )
    sums = []
    for kind in extractors:
        rare_keys = partial_sums.select("row", explode(f"{kind}_rare").alias("key"))
        # Aggregate means rather than sums, which duplicate rows would inflate.
        means = (
            rare_keys.join(weights[kind].select("key", "weight"), "key", "left")
            .groupBy("row")
            .agg(
                (count("weight") / count("*")).alias(f"{kind}_share"),
                (F.sum("weight") / count("*")).alias(f"{kind}_mean"),
            )
        )
        result = result.join(means, "row", "left")
        features, n_rare = col(f"{kind}_features"), col(f"{kind}_rare")
        weighted = (
            features
            - n_rare
            + F.round(n_rare * zeroifnull(f"{kind}_share")).cast("long")
        )
        total = col(f"{kind}_total") + n_rare * zeroifnull(f"{kind}_mean")
        sums.append(
            struct(
                features.alias("features"),
                weighted.alias("weighted"),
                total.alias("total"),
            ).alias(kind)
        )
    return result.select(*texts.drop("text").columns, *sums)


def _collect_top_weights(weights: DataFrame, max_keys: int) -> pd.Series:
    """Collect the weights of up to ``max_keys`` most frequent keys, using a count histogram to avoid a sort."""
    count_bucket = floor(4 * log2(col("count") + 1))
    histogram = Counter(dict(weights.groupBy(count_bucket).agg(count("*")).collect()))
    while histogram.total() > max_keys:
        del histogram[min(histogram)]
    table = (
        weights.where(count_bucket.isin(list(histogram)))
        .select("key", "weight")
        .toArrow()
    )
    return pd.Series(table["weight"].to_numpy(), table["key"].to_numpy())


class _CountBuffer:
    """Per-task buffer of key counts, flushed whenever it exceeds its size limit."""

    def __init__(self, kind: str):
        self.kind = kind
        self._clear()

    def add(self, keys: np.ndarray, increment: int) -> Iterator[pa.RecordBatch]:
        unique_keys, counts = np.unique(keys.view(np.int64), return_counts=True)
        self._keys.append(unique_keys)
        self._counts.append(counts * increment)
        if sum(map(len, self._keys)) > 3 * _MAX_BUFFERED_COUNTS // 2:
            self._merge()
            if len(self._keys[0]) > _MAX_BUFFERED_COUNTS:
                yield self.drain()

    def drain(self) -> pa.RecordBatch:
        self._merge()
        (keys,), (counts,) = self._keys, self._counts
        self._clear()
        return pa.record_batch(
            {"kind": pa.repeat(self.kind, len(keys)), "key": keys, "count": counts}
        )

    def _clear(self) -> None:
        self._keys, self._counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]

    def _merge(self) -> None:
        keys = np.concatenate(self._keys)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
        self._keys, self._counts = [keys[starts]], [
            np.add.reduceat(np.concatenate(self._counts)[order], starts)
        ]
