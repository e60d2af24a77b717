"""Size estimation and materialization of intermediate results."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobmart.sources.files import ensure_checkpoint_dir, create_scratch_dir

# Input below the minimum is not worth a separate task; above the maximum, Spark's own splitting is sufficient.
_MIN_TASK_BYTES = 256 * 1024
_MAX_REPARTITION_BYTES = 24 * 1024 * 1024


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, so it is computed once and survives executor loss.

    The result is stored as Parquet, so it has a known size and supports column pruning.
    """
    path = f"{create_scratch_dir(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_partitions(df: DataFrame) -> DataFrame:
    """Save a DataFrame to a reliable checkpoint, preserving its partitioning and row order."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so it has a known size and needs no tasks to read."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's inputs. An input of unknown size is treated as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).computeStats().sizeInBytes())
        for index in range(leaves.size())
    )


def is_small_input(df: DataFrame) -> bool:
    """Return whether a DataFrame's total input size is within the session's broadcast threshold."""
    return (
        estimate_input_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for a DataFrame is within the broadcast threshold."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input, which Spark would read in one or two tasks, to parallelize expensive parsing.

    A large input is returned unchanged, without a shuffle.
    """
    input_bytes = estimate_input_bytes(df)
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, input_bytes // _MIN_TASK_BYTES
    )
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and input_bytes <= _MAX_REPARTITION_BYTES
        else df
    )
