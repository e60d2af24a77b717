"""Corpus pipeline: filter by quality, remove near-duplicates and benchmark contamination, redact, and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing ``labels`` and ``benchmark``,
and processes the full output of the previous stage. All but the last preserve the columns of ``docs``, including any
besides ``doc_id``, ``text`` and ``source``. Null text is treated as empty but stays null, and empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from jobmart.llm.byte_bpe import ByteBpe, encode_documents
from jobmart.llm.decontamination import find_contamination
from jobmart.llm.key_filter import drop_listed_rows
from jobmart.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from jobmart.llm.queries import (
    MIN_QUALITY_SCORE,
    train_quality_model,
    scan_secrets_by_source,
)
from jobmart.llm.secret_scan import redact_secrets
from jobmart.operators.intermediate import materialize, repartition_small_input
from jobmart.sources.warehouse import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Without training labels, every document is rejected."""
    docs = repartition_small_input(docs)
    return docs.where(
        train_quality_model(docs, read_table(spark, sf_dir, "labels")).score()
        >= MIN_QUALITY_SCORE
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate group (five-word shingles, 80% similarity), with no repeated rows."""
    return drop_near_duplicates(
        docs, find_near_duplicate_groups(repartition_small_input(docs))
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with different numbers, names or units."""
    contamination = find_contamination(
        repartition_small_input(docs), read_table(spark, sf_dir, "benchmark")
    )
    return drop_listed_rows(docs, contamination.where(size("leaks") > 0))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact potentially live credentials, but not widely copied examples. Updates ``n_chars`` if present."""
    return redact_secrets(
        docs,
        scan_secrets_by_source(repartition_small_input(docs)),
        "n_chars" if "n_chars" in docs.columns else None,
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``(doc_id, n_tokens, token_ids)`` using the byte-level BPE vocabulary in ``TOKENIZER_DIR``."""
    return encode_documents(repartition_small_input(docs), ByteBpe.from_rank_file())


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_credentials),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
