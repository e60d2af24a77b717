"""Quality rules using built-in Spark functions: repetition counts and similarity to a trusted corpus.

Unigrams and bigrams are hashed into buckets, and the trusted and raw corpora each define a multinomial distribution
over them (Xie, Santurkar, Ma and Liang, 2023). A document's mean log-likelihood ratio per n-gram is near or slightly
above zero if it resembles the trusted texts, and negative if its n-grams occur only in the raw corpus.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    length,
    lit,
    log,
    pmod,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    rint,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    xxhash64,
)

from jobmart.functions.aggregates import count_label
from jobmart.llm.corpus import sanitize_text
from jobmart.operators.combine import union_with_label

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
_ASCII_WHITESPACE = r"\x20\x09-\x0D"
# Weights are fixed-point integers (1e-4 nats), so sums are exact and results do not depend on floating-point error.
_UNITS_PER_NAT = 10_000
# Additive smoothing for a bucket's ratio, so that buckets too rare to be informative get a weight near zero.
_PSEUDO_COUNT = 16


def apply_quality_rules(
    docs: DataFrame,
    trusted: DataFrame,
    min_log_ratio: float = -0.07,
    buckets: int = 1 << 16,
) -> DataFrame:
    """Evaluate each document against fixed rules and score its similarity to the ``text`` column of ``trusted``.

    ``n_words``         number of runs of characters other than ASCII whitespace
    ``word_chars``      number of code points in those words
    ``n_symbols``       number of characters in ``#*$%&|<>``
    ``n_dup_lines``     number of non-blank lines that duplicate an earlier line
    ``n_repeat_words``  number of words covered by a trigram that occurs more than once in the text
    ``base_failed``     fewer than 50 words, or more than half of them repeated
    ``kept``            not ``base_failed``, and ``log_ratio`` is at least ``min_log_ratio``
    ``log_ratio``       nats per n-gram; zero for a text without words, and for all rows if ``trusted`` has no words

    The raw distribution counts every n-gram of every document. Only bucket counts are shuffled.
    """
    weighted = _with_ngram_hashes(docs, "doc_id").withColumn(
        "weights", _compute_bucket_weights(docs, trusted, buckets)
    )
    weights = col("weights")
    lines = F.filter(
        split("text", "\n"), lambda line: line.rlike(f"[^{_ASCII_WHITESPACE}]")
    )
    total_weight = aggregate(
        _ngrams(),
        lit(0).cast("long"),
        lambda acc, ngram: acc + weights[_bucket_index(ngram, buckets)],
    )
    trigrams = _hash_with_word_at_offset("pairs", 2)
    indexed_trigrams = arrays_zip(
        trigrams.alias("triple"), sequence(lit(0), size("words")).alias("start")
    )

    # Each step projects the arrays that the next one reuses as named columns, so that Spark computes them only once.
    features = weighted.select(
        "doc_id",
        size("words").cast("long").alias("n_words"),
        length(regexp_replace("text", f"[{_ASCII_WHITESPACE}]+", ""))
        .cast("long")
        .alias("word_chars"),
        regexp_count("text", lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        sort_array(indexed_trigrams).alias("triples"),
        (
            total_weight
            / (greatest(2 * size("words") - 1, lit(1)) * float(_UNITS_PER_NAT))
        ).alias("log_ratio"),
    )
    with_repeats = features.withColumn(
        "starts", F.filter("triples", _matches_adjacent_trigram)["start"]
    )
    repeated_positions = array_distinct(
        flatten(transform("starts", lambda start: array(start, start + 1, start + 2)))
    )
    metrics_struct = struct(
        "n_words",
        "word_chars",
        "n_symbols",
        (size("lines") - size(array_distinct("lines")))
        .cast("long")
        .alias("n_dup_lines"),
        size(repeated_positions).cast("long").alias("n_repeat_words"),
        "log_ratio",
    )
    # The generator blocks predicate pushdown, which would make a caller's filter recompute each array for every word.
    metrics = with_repeats.select("doc_id", inline(array(metrics_struct)))
    fails_base_rules = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    passes_all_rules = ~fails_base_rules & (col("log_ratio") >= min_log_ratio)
    return metrics.select(
        *metrics.columns[:-1],
        fails_base_rules.alias("base_failed"),
        passes_all_rules.alias("kept"),
        "log_ratio",
    )


def _with_ngram_hashes(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each sanitized ``text`` with its unigram hashes (``words``) and bigram hashes (``pairs``)."""
    word_hashes = transform(
        regexp_extract_all("text", lit(f"[^{_ASCII_WHITESPACE}]+"), 0),
        lambda word: xxhash64(word),
    )
    texts = docs.select(*passthrough_cols, sanitize_text().alias("text"))
    return texts.withColumn("words", word_hashes).withColumn(
        "pairs", _hash_with_word_at_offset("words", 1)
    )


def _hash_with_word_at_offset(hashes_col: str, offset: int) -> Column:
    """Combine each hash in ``hashes_col`` with the word ``offset`` positions later, where one exists."""
    shifted_words = F.slice("words", offset + 1, size("words"))
    return transform(
        shifted_words, lambda word, index: xxhash64(col(hashes_col)[index], word)
    )


def _ngrams() -> Column:
    return concat("words", "pairs")


def _bucket_index(ngram: Column, buckets: int) -> Column:
    return pmod(ngram, lit(buckets).cast("long")).cast("int")


def _matches_adjacent_trigram(entry: Column, index: Column) -> Column:
    prev_trigram, next_trigram = (
        get("triples", index + offset)["triple"] for offset in (-1, 1)
    )
    return (entry["triple"] == prev_trigram) | (entry["triple"] == next_trigram)


def _compute_bucket_weights(raw: DataFrame, trusted: DataFrame, buckets: int) -> Column:
    """Return a constant array column with each bucket's log-likelihood ratio.

    Raw counts are leave-one-out, because the n-gram being scored is itself part of the raw corpus. Otherwise every
    rare word would penalize the only document that contains it.
    """
    ngrams_by_corpus = {
        corpus: _with_ngram_hashes(texts).select(explode(_ngrams()).alias("gram"))
        for corpus, texts in {"raw": raw, "trusted": trusted}.items()
    }
    # Add one padding row per bucket, counted in neither corpus, so that the array is dense.
    ngrams = union_with_label(
        {**ngrams_by_corpus, "neither": raw.sparkSession.range(buckets).toDF("gram")},
        "side",
    )
    counts = ngrams.groupBy(_bucket_index(col("gram"), buckets)).agg(
        *(count_label("side", corpus).alias(corpus) for corpus in ngrams_by_corpus)
    )
    scale = F.sum("trusted") / greatest(F.sum("raw"), lit(1))
    histogram = counts.agg(
        sort_array(collect_list(struct("*"))).alias("buckets"), scale.alias("scale")
    )

    def compute_weight(bucket: Column) -> Column:
        expected = col("scale") * greatest(bucket["raw"] - 1, lit(0))
        ratio = (bucket["trusted"] + _PSEUDO_COUNT) / (expected + _PSEUDO_COUNT)
        return rint(_UNITS_PER_NAT * log(ratio)).cast("int")

    # Spark constant-folds from_json into one literal, whereas an array of individual literals takes minutes to plan.
    (weights_json,) = histogram.select(
        to_json(transform("buckets", compute_weight))
    ).first()
    return from_json(lit(weights_json), "array<int>")
