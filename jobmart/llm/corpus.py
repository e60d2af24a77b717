"""Corpus helpers for text sanitization, row keys, bounded sampling, and batched text processing with numpy."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobmart.session import distribute_package

# Intermediate arrays are many times larger than the input text. At this chunk size they fit in the CPU caches.
_CHUNK_BYTES = 1 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitize_text(column: str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def row_key() -> Column:
    """Build a composite key of ``doc_id`` and a text hash, to distinguish rows with duplicate or null ids.

    The key depends only on content, so it is stable across task retries. As a struct, it is a null-safe join key.
    """
    return struct(
        col("doc_id"), xxhash64(col("text").cast("string")).alias("text_hash")
    )


def select_keyed_texts(docs_df: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select the ``row`` key and sanitized ``text`` of each document, plus any extra columns."""
    return docs_df.select(
        row_key().alias("row"), sanitize_text().alias("text"), *extra_columns
    )


def assign_fold(num_folds: int) -> Column:
    """Assign a fold as the CRC-32 of the ``doc_id`` string modulo ``num_folds``. Null ids go to fold 0."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds, lit(0))


def clean_labels(labels_df: DataFrame, column: str) -> DataFrame:
    """Return one ``label`` of 0 or 1 per ``doc_id``, dropping null ids, invalid values and conflicting labels."""
    valid_df = (
        labels_df.select("doc_id", col(column).cast("int").alias("label"))
        .dropna()
        .where("label IN (0, 1)")
    )
    min_max_df = valid_df.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return min_max_df.where("label = highest").drop("highest")


def sample_by_id(df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample at most ``max_rows`` distinct rows by the hash of ``doc_id``."""
    # Pre-filter by hash, or every task would send up to ``max_rows`` rows to the single task that merges them.
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    candidates_df = df.where(xxhash64("doc_id") / 2.0**64 + 0.5 <= fraction)
    return (
        candidates_df.distinct().orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    )


def with_texts(sample_df: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Join ``text`` onto a sample from ``sample_by_id``, broadcasting the bounded sample to avoid shuffling text."""
    return (
        docs_df.select("doc_id", "text")
        .join(broadcast(sample_df), "doc_id")
        .withColumn("text", sanitize_text())
    )


def configure_workers(spark: SparkSession) -> None:
    """Distribute this package to Python workers and limit Arrow batches to 4 MB, unless a limit is already set.

    Each task holds several copies of a batch outside the JVM heap. At Spark's default of 64 MB, that exceeds the
    typical executor memory overhead.
    """
    distribute_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * _CHUNK_BYTES)


def iter_chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that divide ``texts`` into chunks of about 1 MB, without splitting any individual text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _CHUNK_BYTES
    )
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Iterable],
    result_ddl: str,
    only: Callable[[pa.RecordBatch], np.ndarray] | None = None,
) -> DataFrame:
    """Replace ``text`` with the columns that ``func`` returns for each batch of texts, one value per text.

    ``only`` returns a mask of the rows to keep. Filtering here avoids a second Python worker per task.
    """
    passthrough_schema = df.drop("text").schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(result_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(only(batch)) if only else batch
            for chunk in iter_chunks(batch["text"]):
                arrays = [
                    *batch[chunk].select(passthrough_schema.names).columns,
                    *func(batch["text"][chunk]),
                ]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    configure_workers(df.sparkSession)
    return df.mapInArrow(map_batches, schema)


def score_text_column(
    score_func: Callable[[pa.Array], np.ndarray], column: str = "text"
) -> Column:
    """Apply the batch scoring function ``score_func`` to a text column as an Arrow UDF."""

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    np.empty(0),
                    *(score_func(texts[chunk]) for chunk in iter_chunks(texts)),
                ]
            )
        )

    configure_workers(SparkSession.active())
    return score_texts(sanitize_text(column))


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Sequence],
    result_ddl: str,
    then_by: str,
) -> DataFrame:
    """Apply ``func`` to batches that are sorted by a numeric key and contain one or more complete groups.

    For many small groups this is far cheaper than one call per group. The caller must bound the group size.
    Rows within a group are sorted by ``then_by``, so the input order is deterministic across task retries.
    """
    schema = StructType.fromDDL(result_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_groups(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            list(func(pa.concat_batches(parts))), schema=arrow_schema
        )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            keys = batch[key].to_numpy()
            last_group_start = np.searchsorted(keys, keys[-1])
            if last_group_start or (
                buffered and buffered[0][key][0].as_py() != keys[0]
            ):
                yield process_groups([*buffered, batch[:last_group_start]])
                buffered = []
            buffered.append(batch[last_group_start:])
        if buffered:
            yield process_groups(buffered)

    configure_workers(df.sparkSession)
    return (
        df.repartition(key)
        .sortWithinPartitions(key, then_by)
        .mapInArrow(map_batches, schema)
    )


def replace_unicode_punctuation(texts: pa.Array) -> pa.Array:
    """Replace non-ASCII punctuation, whitespace and symbols with spaces so that they also act as word delimiters."""
    return pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
