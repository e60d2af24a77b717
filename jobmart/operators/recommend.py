"""Item recommendations for baskets, based on item co-occurrence.

A candidate's score is the log of its overall share plus its affinity to each item in the basket. This is
naive Bayes with a damped likelihood, since the items in a basket are far from independent.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrow_udf,
    col,
    desc,
    explode,
    expr,
    lit,
    log,
    log1p,
    rint,
    sequence,
    size,
)

from jobmart.functions.aggregates import collect_ordered_list
from jobmart.functions.text import null_to_empty_list
from jobmart.operators.combine import union_all
from jobmart.operators.dedup import top_n_per_key
from jobmart.operators.intermediate import materialize
from jobmart.operators.itemsets import count_itemsets
from jobmart.operators.joins import join_dimension
from jobmart.operators.numbering import with_row_number

# Up to this many items, the affinities fit in a 32 MB broadcast matrix. Larger models are scored with joins.
MAX_MATRIX_ITEMS = 2_000
_SCORING_BATCH_SIZE = 200
# Pair counts are smoothed towards the overall shares using a prior of this many observations.
_PRIOR_PAIRS = 100
_DAMPING = 0.5


@dataclass(frozen=True)
class Recommender:
    """A trained co-occurrence model, stored as two DataFrames.

    ``shares`` holds each ``candidate`` (a string), its ``share`` of all items and the resulting ``base_score``.
    ``affinities`` holds the ``affinity`` of each co-occurring ``item`` and ``candidate`` pair.
    """

    shares: DataFrame
    affinities: DataFrame

    @classmethod
    def learn(cls, baskets: DataFrame) -> "Recommender":
        """Fit the model on baskets of sorted, distinct ``items``, weighting each basket by ``weight``."""
        total_items = baskets.agg(F.sum(size("items") * col("weight"))).scalar()
        item_counts = count_itemsets(baskets, "candidate")
        shares = item_counts.select(
            "candidate", (col("weight") / total_items).alias("share")
        )
        shares = materialize(
            shares.withColumn("base_score", _to_fixed_point(log("share")))
        )
        symmetric_pairs_expr = "stack(2, a, b, b, a) AS (item, candidate)"
        pairs = count_itemsets(baskets, "a", "b").selectExpr(
            symmetric_pairs_expr, "weight"
        )
        affinity = _to_fixed_point(
            _DAMPING * log1p(col("weight") / (_PRIOR_PAIRS * col("share")))
        )
        return cls(
            shares,
            pairs.join(shares, "candidate").select(
                "item", "candidate", affinity.alias("affinity")
            ),
        )

    def by_popularity_alone(self, count: int, max_basket_size: int) -> Column:
        """Return the popularity baseline: the most frequent candidates not already in a basket's ``items``."""
        most_popular = self.shares.orderBy(desc("share"), "candidate").limit(
            count + max_basket_size
        )
        ranked = most_popular.withColumn("rarity", -col("share")).agg(
            collect_ordered_list("candidate", by="rarity")
        )
        return F.slice(array_except(ranked.scalar(), "items"), 1, count)

    def suggest(
        self,
        baskets: DataFrame,
        key: str,
        count: int,
        max_matrix_items: int = MAX_MATRIX_ITEMS,
    ) -> DataFrame:
        """Add ``suggestions``, the top candidates not already in ``items``. ``key`` must be unique per basket."""
        shares = self.shares.limit(max_matrix_items + 1).toArrow()
        if len(shares) <= max_matrix_items:
            return self._suggest_by_matrix(baskets, count, shares.sort_by("candidate"))
        return self._suggest_by_joins(baskets, key, count)

    def _suggest_by_matrix(
        self, baskets: DataFrame, count: int, shares: pa.Table
    ) -> DataFrame:
        names = shares["candidate"].combine_chunks()
        pairs = self.affinities.toArrow()
        # The last row is for unknown items. The -inf diagonal excludes items that are already in the basket.
        matrix = np.zeros((len(names) + 1, len(names)))
        matrix[
            tuple(
                pc.index_in(pairs[column], names).to_numpy()
                for column in ("item", "candidate")
            )
        ] = pairs["affinity"]
        np.fill_diagonal(matrix, -np.inf)
        broadcast_model = baskets.sparkSession.sparkContext.broadcast(
            (names, shares["base_score"].to_numpy(), matrix)
        )

        def recommend_batch(items: pa.ListArray) -> pa.ListArray:
            candidates, base_scores, affinities = broadcast_model.value
            scores = np.tile(base_scores, (len(items), 1))
            item_indices = (
                pc.index_in(items.flatten(), candidates)
                .fill_null(len(candidates))
                .to_numpy()
            )
            sizes = items.value_lengths().fill_null(0).to_numpy()
            scores[sizes > 0] += np.add.reduceat(
                affinities[item_indices], (sizes.cumsum() - sizes)[sizes > 0]
            )
            top_k = np.empty((len(items), count), int)
            basket_indices = np.arange(len(items))
            for rank in range(count):
                best_indices = scores.argmax(axis=1)
                top_k[:, rank] = np.where(
                    np.isfinite(scores[basket_indices, best_indices]), best_indices, -1
                )
                scores[basket_indices, best_indices] = -np.inf
            is_valid = top_k >= 0
            return pa.ListArray.from_arrays(
                np.append(0, is_valid.sum(axis=1).cumsum()),
                candidates.take(top_k[is_valid]),
            )

        @arrow_udf("array<string>")
        def recommend_udf(items: pa.Array) -> pa.Array:
            # Score identical baskets once per batch. Deduplicating them up front would require a shuffle.
            codes = (
                pc.binary_join(items.cast(pa.list_(pa.string())), "\0")
                .fill_null("")
                .dictionary_encode()
                .indices
            )
            distinct = items.take(np.unique(codes, return_index=True)[1])
            offsets = range(0, len(distinct), _SCORING_BATCH_SIZE)
            return pa.concat_arrays(
                [
                    recommend_batch(distinct.slice(offset, _SCORING_BATCH_SIZE))
                    for offset in offsets
                ]
            ).take(codes)

        return baskets.withColumn("suggestions", recommend_udf("items"))

    def _suggest_by_joins(self, baskets: DataFrame, key: str, count: int) -> DataFrame:
        ranked = materialize(
            with_row_number(self.shares, [desc("share"), "candidate"], "popularity")
        )
        # Candidates with no affinity are ranked by share alone, so only the most popular few need to be scored.
        max_rank = size("items").cast("bigint") + count
        basket_ranks = baskets.withColumn(
            "popularity", explode(sequence(lit(1), max_rank))
        )
        popular = join_dimension(
            basket_ranks, ranked, "popularity", "inner", spread_by=key
        ).withColumn("affinity", lit(0.0))
        basket_items = baskets.withColumn("item", explode("items"))
        related = join_dimension(
            basket_items, materialize(self.affinities), "item", "inner", spread_by=key
        )

        candidates = union_all([popular, related]).where(
            "NOT array_contains(items, candidate)"
        )
        affinity_totals = candidates.groupBy(key, "candidate").agg(
            F.sum("affinity").alias("affinity")
        )
        scored = join_dimension(
            affinity_totals, self.shares, "candidate", "inner", spread_by=key
        )
        top_k = top_n_per_key(
            scored,
            [key],
            [expr("base_score + affinity").desc(), "candidate"],
            count,
            "place",
        )
        suggestions = top_k.groupBy(key).agg(
            collect_ordered_list("candidate", by="place").alias("suggestions")
        )
        return baskets.join(suggestions, key, "left").withColumn(
            "suggestions", null_to_empty_list("suggestions")
        )


def _to_fixed_point(score: Column) -> Column:
    """Round a score to 20 fractional bits, so that sums are exact and ties do not depend on row order."""
    return rint(score * 2**20) / 2**20
