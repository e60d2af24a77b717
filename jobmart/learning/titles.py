"""Normalize free-text job titles to an occupation vocabulary learned from the titles themselves.

A phrase enters the dictionary if postings use it as their whole title, ignoring any seniority prefix. Each title
maps to the longest dictionary phrase it contains, unless another match is far more frequent. This removes
departments, listing numbers and slogans without a blocklist, and using relative frequencies makes it independent
of the number of postings.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    initcap,
    isnotnull,
    lit,
    lower,
    max_by,
    min_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    str_to_map,
    struct,
    substring_index,
    transform,
    try_element_at,
    upper,
    when,
)

from jobmart.functions.text import empty_to_null
from jobmart.operators.intermediate import materialize, repartition_small_input
from jobmart.operators.joins import join_dimension
from jobmart.sources.warehouse import Warehouse, read_table

# Common job title abbreviations and their expansions.
ABBREVIATIONS = {
    "admin": "administrator",
    "assoc": "associate",
    "asst": "assistant",
    "coord": "coordinator",
    "dev": "developer",
    "dir": "director",
    "eng": "engineer",
    "engr": "engineer",
    "jnr": "junior",
    "jr": "junior",
    "mgr": "manager",
    "ops": "operations",
    "snr": "senior",
    "spec": "specialist",
    "sr": "senior",
}
# Words that indicate seniority when they precede the occupation.
SENIORITY_LEVELS = (
    "trainee",
    "junior",
    "associate",
    "senior",
    "lead",
    "staff",
    "principal",
)
# Stop words that identify a non-English title even when it has no accented characters.
FOREIGN_STOP_WORDS = (
    "da",
    "de",
    "del",
    "der",
    "des",
    "di",
    "du",
    "en",
    "et",
    "und",
    "van",
    "voor",
    "y",
)

# A phrase is treated as a noisy variant if another in the same title is more than this many times as frequent.
VARIANT_FREQUENCY_RATIO = 10

# Separates the parts of a title: anything other than letters, spaces and intra-word punctuation.
_SEPARATOR_PATTERN = r"(?:[^\p{L}\p{M}\p{Zs}.'&+/-]|\p{Zs}[/-]\p{Zs})++"
_PART_DELIMITER = "|"
_SENIORITY_PATTERN = f"(?:{'|'.join(SENIORITY_LEVELS)})"
_FOREIGN_PATTERN = rf"[\p{{L}}&&[^a-z]]|\b(?:{'|'.join(FOREIGN_STOP_WORDS)})\b"


def unify_job_titles(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Derive ``unified_title`` and ``seniority`` for each job, and write the ``title_vocabulary`` table.

    A non-English occupation maps to the standard role held by the majority of its postings. A title with no
    dictionary match falls back to its first part, and a title without letters yields null.
    """
    jobs = repartition_small_input(read_table(spark, source, "jobs"))
    jobs = materialize(
        jobs.select(
            "job_id",
            "job_title",
            "job_title_short",
            normalize_title("job_title").alias("plain"),
        )
    )
    phrases = materialize(build_phrase_dictionary(jobs))
    matches = materialize(
        _match_longest_phrase(jobs.select("plain").distinct(), phrases)
    )
    Warehouse(spark, target).replace(
        "title_vocabulary", matches.select(phrases.columns).distinct()
    )

    jobs_with_matches = join_dimension(jobs, matches, "plain", spread_by="job_id")
    occupation = coalesce(
        "occupation",
        empty_to_null(
            _strip_seniority(substring_index("plain", f" {_PART_DELIMITER} ", 1))
        ),
    )
    seniority = empty_to_null(
        regexp_extract(
            "plain", rf"(?:^|\{_PART_DELIMITER} )({_SENIORITY_PATTERN}) \p{{L}}", 1
        )
    )
    return jobs_with_matches.select(
        "job_id",
        "job_title",
        initcap(occupation).alias("unified_title"),
        initcap(seniority).alias("seniority"),
    )


def normalize_title(title_col: str) -> Column:
    """Case-fold a title, expand its abbreviations and delimit its parts with a pipe."""
    # Uppercasing first folds letters that have two lowercase forms, such as the German sharp s.
    delimited = regexp_replace(upper(title_col), _SEPARATOR_PATTERN, _PART_DELIMITER)
    case_folded = regexp_replace(lower(delimited), r"\p{M}", "")
    tokens = regexp_extract_all(case_folded, lit(rf"\p{{L}}+\+*|\{_PART_DELIMITER}"), 0)
    expansions = str_to_map(
        lit(
            ",".join(f"{abbr}:{expansion}" for abbr, expansion in ABBREVIATIONS.items())
        )
    )
    text = array_join(
        transform(
            tokens, lambda token: coalesce(try_element_at(expansions, token), token)
        ),
        " ",
    )
    return btrim(text, lit(f" {_PART_DELIMITER}"))


def build_phrase_dictionary(jobs: DataFrame) -> DataFrame:
    """Return each ``phrase`` used as a whole title, with its ``postings`` count and canonical ``occupation``.

    Multi-part titles and keyword-stuffed titles (mostly repeated words) are excluded as noise.
    """
    words = split("plain", " ")
    is_keyword_stuffed = 2 * size(array_distinct(words)) < size(words)
    clean_titles = jobs.where(
        ~col("plain").contains(_PART_DELIMITER)
        & (col("plain") != "")
        & ~is_keyword_stuffed
    )
    phrase_role_counts = clean_titles.groupBy(
        _strip_seniority(col("plain")).alias("phrase"),
        _strip_seniority(lower("job_title_short")).alias("role"),
    ).agg(
        count("*").alias("postings"),
        count_if(lower("job_title").rlike(_FOREIGN_PATTERN)).alias("foreign_postings"),
    )

    labelled_count = when(isnotnull("role"), col("postings")).otherwise(0)
    is_translation = (F.sum("foreign_postings") * 2 > F.sum("postings")) & (
        F.max(labelled_count) * 2 > F.sum(labelled_count)
    )
    occupation = when(is_translation, max_by("role", labelled_count)).otherwise(
        col("phrase")
    )
    return phrase_role_counts.groupBy("phrase").agg(
        occupation.alias("occupation"), F.sum("postings").alias("postings")
    )


def _match_longest_phrase(titles: DataFrame, phrases: DataFrame) -> DataFrame:
    """Match each ``plain`` title to its longest dictionary phrase, skipping noisy variants. Ties go to the earliest."""
    # Only generate n-grams whose first word and length match a dictionary phrase, so long titles stay cheap.
    phrase_words = split("phrase", " ")
    lengths_by_first_word = phrases.groupBy(phrase_words[0].alias("word")).agg(
        collect_set(size(phrase_words)).alias("lengths")
    )
    title_words = materialize(
        titles.select(
            "plain", explode(array_distinct(split("plain", " "))).alias("word")
        )
    )
    ngrams = materialize(
        join_dimension(
            title_words, lengths_by_first_word, "word", "inner", spread_by="plain"
        )
        .withColumn("words", split("plain", " "))
        .select("*", posexplode("words").alias("start", "first"))
        .where("first = word")
        .withColumn("length", explode("lengths"))
        .where("start + length <= size(words)")
        .selectExpr(
            "plain",
            "start",
            "length",
            "array_join(slice(words, start + 1, length), ' ') AS phrase",
        )
    )
    matches = join_dimension(ngrams, phrases, "phrase", "inner", spread_by="plain")
    matches_with_max = matches.withColumn(
        "most_postings", F.max("postings").over(Window.partitionBy("plain"))
    )
    best_match = min_by(
        struct(*phrases.columns), struct(-col("length"), "start")
    ).alias("best")
    frequent_matches = matches_with_max.where(
        col("postings") * VARIANT_FREQUENCY_RATIO >= col("most_postings")
    )
    return frequent_matches.groupBy("plain").agg(best_match).select("plain", "best.*")


def _strip_seniority(text: Column) -> Column:
    return regexp_replace(text, f"^(?:{_SENIORITY_PATTERN} )++", "")
