"""Detect verbatim or edited licence texts by diagonal voting.

Every word trigram in a document is joined to its occurrences in the templates. Each hit votes for a diagonal: its
position in the document minus its position in the template. A verbatim copy puts all votes on one diagonal.
Insertions and deletions shift later votes to a nearby diagonal, so nearby diagonals are merged, and the span that
they cover is then verified by aligning it with the template.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    flatten,
    isnotnull,
    lag,
    lit,
    posexplode_outer,
    size,
    struct,
    udf,
    zeroifnull,
)

from jobmart.llm.arrays import ALPHANUMERIC, Ragged, find_words
from jobmart.llm.corpus import select_keyed_texts, map_texts
from jobmart.llm.license_templates import TEMPLATES, LicenseTemplate
from jobmart.operators.intermediate import materialize, create_local_df

NGRAM_SIZE = 3
_MAX_BROADCAST_NGRAMS = 1_000_000
_MATCHES_SCHEMA = "array<struct<first_word: long, last_word: long, template: int, label: string, score: double>>"


class Match(NamedTuple):
    """A verified span. Word positions are zero-based, and ``template`` is an index into the scanned templates."""

    first_word: int
    last_word: int
    template: int
    label: str
    score: float


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    max_shift: int = 8,
) -> DataFrame:
    """Return ``(doc_id, n_words, matches)``, where ``matches`` is a sorted, possibly empty array of ``Match``.

    Words are runs of ASCII letters, digits and characters from other scripts. ASCII case is ignored. Diagonals at
    most ``max_shift`` words apart are merged. The score is the number of aligned words divided by the length of the
    template or the span, whichever is longer. Every verbatim copy is reported; an edited copy is suppressed if better
    matches cover most of it. The texts are scanned once, and only hits are shuffled.
    """
    template_ngrams = _extract_ngrams(
        _words(pa.array([template.text for template in templates], pa.string()))
    )
    if not template_ngrams.lengths.all():
        raise ValueError(f"a template needs at least {NGRAM_SIZE} words")

    def extract_doc_ngrams(texts: pa.Array) -> Sequence:
        words = _words(texts)
        return words.lengths, _extract_ngrams(words).to_arrow()

    doc_ngrams = map_texts(
        select_keyed_texts(docs), extract_doc_ngrams, "n_words long, grams array<long>"
    )
    # Keep one row for each document's first n-gram even without a hit, so the same scan also lists all documents.
    is_first_doc_row = (zeroifnull("position") == 0) & coalesce(
        "is_first_place", lit(True)
    )
    hits = materialize(
        doc_ngrams.select(
            "row", "n_words", posexplode_outer("grams").alias("position", "gram")
        )
        .join(
            _index_template_ngrams(docs.sparkSession, templates, template_ngrams),
            "gram",
            "left",
        )
        .where(is_first_doc_row | isnotnull("template"))
        .drop("gram")
    )
    template_lengths = (template_ngrams.lengths + NGRAM_SIZE - 1).tolist()

    @udf(_MATCHES_SCHEMA, useArrow=True)
    def verify_spans(spans: list) -> list[Match]:
        aligned = [
            _align_hits(
                hits,
                template_id,
                templates[template_id].label,
                template_lengths[template_id],
            )
            for template_id, hits in spans
        ]
        return _select_best_matches(
            [
                match
                for match in aligned
                if match.score >= templates[match.template].min_score
            ]
        )

    spans = _merge_diagonals(hits.where(isnotnull("template")), max_shift)
    matches = spans.groupBy("row").agg(
        verify_spans(collect_list(struct("template", "hits"))).alias("matches")
    )
    all_docs = (
        hits.where(is_first_doc_row)
        .select("row", "n_words")
        .join(matches, "row", "left")
    )
    return all_docs.select(
        "row.doc_id",
        "n_words",
        coalesce("matches", array().cast(_MATCHES_SCHEMA)).alias("matches"),
    )


def _words(texts: pa.Array) -> Ragged:
    return find_words(pc.ascii_lower(texts), ALPHANUMERIC).hashes()


def _extract_ngrams(words: Ragged) -> Ragged:
    return words.windows(NGRAM_SIZE)


def _index_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], template_ngrams: Ragged
) -> DataFrame:
    """Build an inverted index of template n-gram positions. ``is_first_place`` flags one row per distinct n-gram."""
    rows, seen = [], set()
    for template_id, (template, ngrams) in enumerate(
        zip(templates, template_ngrams.to_arrow().to_pylist(), strict=True)
    ):
        # Each vote aligns at most NGRAM_SIZE words, so a span with fewer than min_votes cannot reach min_score.
        min_words = template.min_score * (len(ngrams) + NGRAM_SIZE - 1)
        min_votes = (
            len(ngrams) if template.min_score == 1 else int(min_words / NGRAM_SIZE)
        )
        for position, ngram in enumerate(ngrams):
            rows.append(
                (
                    ngram,
                    template_id,
                    position,
                    len(ngrams),
                    min_votes,
                    ngram not in seen,
                )
            )
            seen.add(ngram)
    schema = "gram long, template int, place int, n_grams int, min_votes int, is_first_place boolean"
    ngram_index = create_local_df(spark, rows, schema)
    return broadcast(ngram_index) if len(rows) <= _MAX_BROADCAST_NGRAMS else ngram_index


def _merge_diagonals(hits: DataFrame, max_shift: int) -> DataFrame:
    """Return ``(row, template, hits)`` for each complete diagonal and each run of nearby ones with enough votes."""
    diagonal = (col("position") - col("place")).alias("diagonal")
    diagonals = hits.groupBy("row", "template", "n_grams", "min_votes", diagonal).agg(
        collect_set(struct("position", "place")).alias("hits")
    )
    window = Window.partitionBy("row").orderBy("template", "is_whole", "diagonal")
    continues_run = (
        ~col("is_whole")
        & (col("template") == lag("template").over(window))
        & (col("diagonal") - lag("diagonal").over(window) <= max_shift)
    )
    return (
        diagonals.withColumn("is_whole", size("hits") == col("n_grams"))
        .where(col("is_whole") | (col("min_votes") < col("n_grams")))
        .withColumn("begins_run", ~coalesce(continues_run, lit(False)))
        .withColumn("run", count_if("begins_run").over(window))
        .groupBy("row", "template", "min_votes", "run")
        .agg(flatten(collect_list("hits")).alias("hits"))
        .where(size("hits") >= col("min_votes"))
    )


def _align_hits(
    hits: Sequence[tuple[int, int]], template_id: int, label: str, template_length: int
) -> Match:
    """Find the best-scoring chain of hits whose positions increase in both the document and the template."""
    doc_positions, template_positions = np.array(sorted(map(tuple, hits))).T
    aligned_words = np.full(len(doc_positions), NGRAM_SIZE)
    chain_starts = doc_positions.copy()
    for i, window_start in enumerate(
        np.searchsorted(doc_positions, doc_positions - template_length)
    ):
        window = slice(window_start, i + 1)
        advance = np.minimum(
            doc_positions[i] - doc_positions[window],
            template_positions[i] - template_positions[window],
        )
        extended_lengths = np.where(
            advance > 0, aligned_words[window] + np.minimum(advance, NGRAM_SIZE), 0
        )
        # Break ties between equally long chains by the latest start, which gives the shortest span.
        predecessor = np.lexsort((chain_starts[window], extended_lengths))[-1]
        if extended_lengths[predecessor]:
            aligned_words[i], chain_starts[i] = (
                extended_lengths[predecessor],
                chain_starts[window][predecessor],
            )
    scores = aligned_words / np.maximum(
        template_length, doc_positions + NGRAM_SIZE - chain_starts
    )
    best = scores.argmax()
    return Match(
        int(chain_starts[best]),
        int(doc_positions[best]) + NGRAM_SIZE - 1,
        template_id,
        label,
        float(scores[best]),
    )


def _select_best_matches(matches: Sequence[Match]) -> list[Match]:
    """Keep all verbatim matches, and drop any other match whose words are mostly covered by better ones."""
    selected, covered = [], set()
    for match in sorted(matches, key=lambda match: (-match.score, match)):
        span = range(match.first_word, match.last_word + 1)
        if match.score == 1 or 2 * len(covered.intersection(span)) <= len(span):
            selected.append(match)
            covered.update(span)
    return sorted(selected)
