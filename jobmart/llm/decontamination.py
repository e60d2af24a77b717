"""Detect benchmark items in documents, even when their numbers, names or units have been changed.

Documents and items are converted to templates and joined on their token window hashes. Matches at the same relative
offset form an alignment, which is valid only if its slot substitutions are consistent: every occurrence of a name in
the item maps to the same name in the document, and distinct names stay distinct. This distinguishes a
re-parameterised question from text that only shares its structure. Templates are not distinctive where all or part of
an item is mostly numeric, so such items are also indexed by their literal tokens, which match copies of the item but
not unrelated tables of numbers.

Thousands of items may share a stock phrase, such as "which of the following is the most likely". If an item's stock
phrases are too short to count as a leak on their own, they are matched only against documents that already match
another of its windows. This misses no leaks and avoids a many-to-many join between all documents and all items that
contain the phrase.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    exists,
    explode,
    flatten,
    inline,
    max_by,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from jobmart.llm.arrays import mix64, lengths_to_offsets
from jobmart.llm.corpus import select_keyed_texts, map_texts, sanitize_text
from jobmart.llm.key_filter import BloomFilter
from jobmart.llm.templates import (
    NAME,
    WORD,
    TokenizedTemplates,
    build_canonical_forms,
    build_literal_form,
)
from jobmart.operators.intermediate import materialize
from jobmart.operators.joins import join_dimension

# A window made up almost entirely of placeholders would match every table and list of names.
MIN_WINDOW_WORDS = 4
# Index of the literal form, which follows the two template forms.
_LITERAL_FORM = 2
_WINDOWS_SCHEMA = """windows array<struct<hash: long, form: int, start: int, width: int, n_tokens: int,
    slots: array<struct<step: int, type: int, value: long>>>>"""


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    window_size: int = 8,
    min_coverage: float = 0.5,
    min_covered_tokens: int = 13,
    stock_places: int = 8,
) -> DataFrame:
    """Return ``(doc_id, row, leaks)``, listing the ``benchmark`` items ``(item_id, text)`` found in each document.

    An item has leaked if consistent alignments cover at least a ``min_coverage`` fraction of its tokens, or at least
    ``min_covered_tokens`` tokens. Each leak records the ``item_id``, its ``coverage`` and a ``reparameterised`` flag.
    Items shorter than ``window_size`` must match in full. In windows with fewer than four ordinary words, the numbers
    must also match. Items with no text, or fewer than four words, numbers and arithmetic signs in total, never match.

    The documents are scanned once. A bounded-size Bloom filter drops almost all non-matching windows within the
    task, so the join size scales with the amount of contamination rather than the size of the benchmark.
    Windows that occur at least ``stock_places`` times in the benchmark are treated as stock phrases, which affects
    performance but never the result.
    """
    covered = col("covered")
    is_leak = (covered / col("n_tokens") >= min_coverage) | (
        covered >= min_covered_tokens
    )
    item_key = struct("item_id", xxhash64(sanitize_text()).alias("text_hash"))
    items_df = benchmark.select(
        item_key.alias("item"), sanitize_text().alias("text")
    ).distinct()
    index_df = materialize(
        map_texts(
            items_df,
            lambda texts: [_extract_item_windows(texts, window_size)],
            _WINDOWS_SCHEMA,
        ).select("item", inline("windows"))
    )
    bloom_filter = BloomFilter(index_df.select("hash"))
    widths_by_form = dict(
        index_df.groupBy("form").agg(sort_array(collect_set("width"))).collect()
    )

    def extract_candidate_windows(texts: pa.Array) -> list[pa.Array]:
        forms = [
            *build_canonical_forms(texts),
            *([build_literal_form(texts)] if _LITERAL_FORM in widths_by_form else []),
        ]
        return [
            _extract_windows(
                forms,
                widths_by_form,
                lambda form_index, starts, hashes, width: bloom_filter.admits(hashes),
            )
        ]

    scanned_df = materialize(
        map_texts(
            select_keyed_texts(docs_df), extract_candidate_windows, _WINDOWS_SCHEMA
        )
    )
    candidates_df = scanned_df.select("row", inline("windows")).select(
        "row",
        "hash",
        col("start").alias("position"),
        col("slots.value").alias("fillers"),
    )
    alignments_df = _consistent_alignments(
        _match_windows(
            candidates_df,
            index_df,
            _find_stock_phrase_windows(index_df, stock_places, is_leak),
        )
    )

    coverage_df = (
        alignments_df.select("*", explode("tokens").alias("token"))
        .groupBy("row", "item", "form", "n_tokens")
        .agg(
            count_distinct("token").alias("covered"),
            bool_or("is_altered").alias("reparameterised"),
        )
        .where(is_leak)
        .withColumn("coverage", covered / col("n_tokens"))
    )
    leak = struct(col("item.item_id").alias("item_id"), "coverage", "reparameterised")
    best_leak = max_by(leak, struct("coverage", ~col("reparameterised")))
    leaks_df = (
        coverage_df.repartition("row")
        .groupBy("row", "item")
        .agg(best_leak.alias("leak"))
        .groupBy("row")
        .agg(sort_array(collect_list("leak")).alias("leaks"))
    )
    joined_df = scanned_df.select("row").join(leaks_df, "row", "left")
    return joined_df.select(
        "row.doc_id", "row", coalesce("leaks", array()).alias("leaks")
    )


def _find_stock_phrase_windows(
    index_df: DataFrame, stock_places: int, is_leak: Column
) -> DataFrame:
    """Return the stock phrase index entries of items whose stock phrases alone do not reach the leak threshold."""
    frequent_hashes_df = (
        index_df.groupBy("hash").count().where(col("count") >= stock_places)
    )
    entries_df = join_dimension(
        index_df, frequent_hashes_df, "hash", "left_semi", spread_by="item"
    )
    coverage_df = entries_df.groupBy("item", "form", "n_tokens").agg(
        size(_collect_union(_token_positions())).alias("covered"),
        collect_list(struct(*index_df.columns)).alias("entries"),
    )
    return materialize(coverage_df.where(~is_leak).select(inline("entries")))


def _match_windows(
    candidates_df: DataFrame, index_df: DataFrame, stock_phrases_df: DataFrame
) -> DataFrame:
    """Join document windows to item windows on hash, skipping document-item pairs that share only stock phrases."""
    if stock_phrases_df.isEmpty():
        return join_dimension(candidates_df, index_df, "hash", "inner", spread_by="row")
    distinctive_df = materialize(
        index_df.join(stock_phrases_df, ["item", "hash"], "left_anti")
    )
    hits_df = materialize(
        join_dimension(candidates_df, distinctive_df, "hash", "inner", spread_by="row")
    )
    pairs_df = hits_df.select("row", "item", "form").distinct()
    stock_lookups_df = join_dimension(
        pairs_df, stock_phrases_df, ["item", "form"], "inner", spread_by="row"
    )
    return hits_df.unionByName(stock_lookups_df.join(candidates_df, ["row", "hash"]))


def _token_positions() -> Column:
    return sequence("start", col("start") + col("width") - 1)


def _collect_union(array_column: Column) -> Column:
    return array_distinct(flatten(collect_set(array_column)))


def _consistent_alignments(hits: DataFrame) -> DataFrame:
    """Return alignments with consistent substitutions, with the item ``tokens`` covered and an ``is_altered`` flag."""

    def build_substitution(slot: Column, replacement: Column) -> Column:
        return struct(
            slot["type"].alias("type"),
            slot["value"].alias("old"),
            replacement.alias("new"),
        )

    def all_distinct(values: Column) -> Column:
        return size(array_distinct(values)) == size(values)

    offset = (col("position") - col("start")).alias("offset")
    alignments_df = hits.groupBy("row", "item", "form", "n_tokens", offset).agg(
        _collect_union(_token_positions()).alias("tokens"),
        _collect_union(zip_with("slots", "fillers", build_substitution)).alias(
            "substitutions"
        ),
    )
    original_hashes = transform(
        "substitutions", lambda pair: xxhash64(pair["type"], pair["old"])
    )
    new_names = F.filter("substitutions", lambda pair: pair["type"] == NAME)["new"]
    is_altered = exists("substitutions", lambda pair: pair["old"] != pair["new"])
    return alignments_df.where(
        all_distinct(original_hashes) & all_distinct(new_names)
    ).withColumn("is_altered", is_altered)


def _extract_item_windows(texts: pa.Array, window_size: int) -> pa.Array:
    forms = [*build_canonical_forms(texts), build_literal_form(texts)]
    needs_literal = _has_too_few_words(forms[0], window_size)

    def should_index(
        form_index: int, starts: np.ndarray, hashes: np.ndarray, width: int
    ) -> np.ndarray:
        form = forms[form_index]
        text_indices = form.tokens.owners()[starts]
        width_matches = (
            np.minimum(form.tokens.lengths, window_size)[text_indices] == width
        )
        return width_matches & (
            needs_literal[text_indices]
            if form_index == _LITERAL_FORM
            else _has_min_words(form, starts, starts + width)
        )

    return _extract_windows(
        forms,
        dict.fromkeys(range(len(forms)), range(MIN_WINDOW_WORDS, window_size + 1)),
        should_index,
    )


def _has_min_words(
    form: TokenizedTemplates, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    cumulative_words = lengths_to_offsets(form.types == WORD)
    return cumulative_words[ends] - cumulative_words[starts] >= MIN_WINDOW_WORDS


def _has_too_few_words(form: TokenizedTemplates, window_size: int) -> np.ndarray:
    """Return a mask of the texts that have too few ordinary words, either overall or in any single window."""
    mask = ~_has_min_words(form, form.tokens.offsets[:-1], form.tokens.offsets[1:])
    starts = np.flatnonzero(form.tokens.window_starts(window_size))
    mask[
        form.tokens.owners()[
            starts[~_has_min_words(form, starts, starts + window_size)]
        ]
    ] = True
    return mask


def _extract_windows(
    forms: Sequence[TokenizedTemplates],
    widths_by_form: Mapping[int, Sequence[int]],
    wanted: Callable[..., np.ndarray],
) -> pa.Array:
    """Return each text's windows of the widths given for each form, filtered by the ``wanted`` predicate."""

    def iter_window_entries() -> Iterator[tuple[np.ndarray, pa.Array]]:
        for form_index, form in enumerate(forms):
            for width in widths_by_form.get(form_index) or [MIN_WINDOW_WORDS]:
                starts = np.flatnonzero(form.tokens.window_starts(width))
                hashes = form.tokens.windows(width).values ^ mix64(
                    np.array([form_index], np.uint64)
                )
                mask = wanted(form_index, starts, hashes, width)
                yield _build_window_entries(
                    form, form_index, width, starts[mask], hashes[mask]
                )

    text_indices, windows = zip(*iter_window_entries(), strict=True)
    text_indices = np.concatenate(text_indices)
    sorted_windows = pa.concat_arrays(windows).take(
        np.argsort(text_indices, kind="stable")
    )
    return _to_list_array(
        np.bincount(text_indices, minlength=len(forms[0].tokens)), sorted_windows
    )


def _build_window_entries(
    form: TokenizedTemplates,
    form_index: int,
    width: int,
    starts: np.ndarray,
    hashes: np.ndarray,
) -> tuple[np.ndarray, pa.Array]:
    """Return the text index and the ``_WINDOWS_SCHEMA`` struct of each window."""
    text_indices = np.searchsorted(form.tokens.offsets, starts, side="right") - 1
    is_slot = form.types[starts[:, None] + np.arange(width)] != WORD
    window_indices, slot_offsets = np.nonzero(is_slot)
    token_indices = starts[window_indices] + slot_offsets
    slots = _to_struct_array(
        step=slot_offsets,
        type=form.types[token_indices],
        value=form.values[token_indices].view(np.int64),
    )
    return text_indices, _to_struct_array(
        hash=hashes.view(np.int64),
        form=np.full(len(starts), form_index),
        start=starts - form.tokens.offsets[text_indices],
        width=np.full(len(starts), width),
        n_tokens=form.tokens.lengths[text_indices],
        slots=_to_list_array(is_slot.sum(axis=1), slots),
    )


def _to_struct_array(**fields: Iterable) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _to_list_array(lengths: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )
