"""Reports that run each corpus operator over the full tables in a source folder, with one row per document or page.

The folder contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    avg,
    coalesce,
    col,
    expr,
    length,
    lit,
    sha2,
    size,
    zeroifnull,
)

from jobmart.llm.byte_bpe import ByteBpe, round_trip
from jobmart.llm.corpus import assign_fold, sample_by_id, clean_labels, with_texts
from jobmart.llm.decontamination import find_contamination
from jobmart.llm.html_extraction import extract_main_text
from jobmart.llm.license_scan import scan_licenses
from jobmart.llm.license_templates import BASE_PHRASES
from jobmart.llm.lm_scoring import score_documents
from jobmart.llm.near_duplicates import find_near_duplicate_groups
from jobmart.llm.quality_classifier import QualityModel, fit_quality_model
from jobmart.llm.quality_rules import apply_quality_rules
from jobmart.llm.secret_scan import is_sensitive, scan_secrets
from jobmart.llm.toxicity import fit_toxicity_model
from jobmart.operators.intermediate import repartition_small_input
from jobmart.sources.warehouse import read_table

MIN_TOXIC_SCORE = 0.5
MIN_QUALITY_SCORE = 0.7


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log probability under context-tree weighting and a unigram model, holding out 10%."""
    held_out = assign_fold(10) == 0
    scores = score_documents(_read_documents(spark, source), learn_from=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def license_report(spark: SparkSession, source: str) -> DataFrame:
    """Return the licenses each document names or quotes, with base phrase positions and the highest match score."""

    def format_labels(matches: Column) -> Column:
        return array_join(array_sort(array_distinct(matches["label"])), ",")

    matches = col("matches")
    base_matches = F.filter(
        matches, lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scan_licenses(_read_documents(spark, source)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def token_digests(
    spark: SparkSession, source: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    return round_trip(
        _read_documents(spark, source), ByteBpe.from_rank_file(folder=tokenizer_folder)
    ).select(
        "doc_id",
        expr("octet_length(packed_ids) div 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity probability, holding out 20%. Negative labels only inform the class prior."""
    docs = _read_documents(spark, source)
    held_out = assign_fold(5) == 0
    labels = clean_labels(read_table(spark, source, "labels").where(~held_out), "toxic")
    (prior,) = labels.agg(zeroifnull(avg("label"))).first()
    model = fit_toxicity_model(docs.where(~held_out), labels.where("label = 1"), prior)
    return _predict_held_out(docs, held_out, model.score(), MIN_TOXIC_SCORE)


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out 25%."""
    docs = _read_documents(spark, source)
    model = train_quality_model(docs, read_table(spark, source, "labels"))
    return _predict_held_out(
        docs, _is_quality_holdout(), model.score(), MIN_QUALITY_SCORE
    )


def contamination_report(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and maximum item coverage."""
    contamination = find_contamination(
        _read_documents(spark, source), read_table(spark, source, "benchmark")
    )
    return contamination.select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        coalesce(array_max("leaks.coverage"), lit(0.0)).alias("coverage"),
        size(F.filter("leaks", lambda leak: leak["reparameterised"]))
        .cast("long")
        .alias("n_reparameterised"),
    )


def quality_rule_report(
    spark: SparkSession, source: str, max_trusted: int = 50_000
) -> DataFrame:
    """Apply the quality rules, using up to ``max_trusted`` documents labelled high quality as the trusted corpus."""
    docs = _read_documents(spark, source)
    positive_labels = clean_labels(
        read_table(spark, source, "labels"), "quality"
    ).where("label = 1")
    return apply_quality_rules(
        docs, with_texts(sample_by_id(positive_labels, max_trusted), docs)
    )


def near_duplicate_report(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate group at 85% similarity, and whether it is the canonical document."""
    groups = find_near_duplicate_groups(_read_documents(spark, source), min_percent=85)
    return groups.select(
        "doc_id",
        "n_shingles",
        "component_id",
        expr("doc_id <=> component_id").alias("kept"),
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    texts = extract_main_text(
        repartition_small_input(read_table(spark, source, "pages"))
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier on the ``quality`` labels, excluding the 25% holdout."""
    return fit_quality_model(
        docs, clean_labels(labels.where(~_is_quality_holdout()), "quality")
    )


def scan_secrets_by_source(docs: DataFrame) -> DataFrame:
    """Scan for secrets without repository metadata, using ``doc_id`` as the repository and ``source`` as the owner."""
    return scan_secrets(docs, owner=col("source"), repository=col("doc_id"))


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    return repartition_small_input(read_table(spark, source, "documents"))


def _is_quality_holdout() -> Column:
    return assign_fold(4) == 2


def _predict_held_out(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
