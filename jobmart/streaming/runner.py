"""Read a table's new files as a stream, and run streaming queries that write to a warehouse."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from jobmart.errors import MissingInputError
from jobmart.schemas import TABLE_SCHEMAS
from jobmart.sources.warehouse import Batch, Files, Warehouse

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# The queries keep state for every posting key, which would outgrow the default on-heap state store.
_STATE_STORE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = Lock()
_POLL_INTERVAL_SECONDS = 1


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming query.

    By default, the query processes all available files in one batch and then stops, which suits scheduled runs.
    If ``every`` is set to an interval such as ``"1 minute"``, it polls for new files until stopped.
    """

    files_per_batch: int | None = None
    every: str | None = None


DEFAULT_TRIGGER = Pace()


class StreamSource:
    """A streaming source for a table's new rows, read with its declared schema.

    It reads either the Parquet files that land in ``source/<table>.parquet``, oldest first, or the loads that jobs
    publish to the table. A load that overwrites the table is treated as new input, provided the stream runs before
    the next overwrite. Files within a load are unordered, so ``files_per_batch`` never splits a load.
    """

    def __init__(self, spark: SparkSession, source: str, table: str, pace: Pace):
        if not Warehouse(spark, source).has(table):
            raise MissingInputError(
                f"there is neither a table {table} nor a landing folder for it in {source}"
            )
        self.spark = spark
        self.source = source
        self.table = table
        self.pace = pace

    def files(self) -> Files:
        """Return the table's current data files."""
        return Warehouse(self.spark, self.source).files(self.table)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the table's current directories, excluding uncommitted loads."""
        warehouse = Warehouse(self.spark, self.source)
        should_limit_files = (
            self.pace.files_per_batch and self.table not in warehouse.published()
        )
        reader_options = (
            {"maxFilesPerTrigger": self.pace.files_per_batch}
            if should_limit_files
            else {}
        )
        files = Files(
            warehouse.files(self.table).folders or (warehouse.new_folder(self.table),)
        )
        return (
            self.spark.readStream.schema(TABLE_SCHEMAS[self.table])
            .options(**reader_options)
            .parquet(files.pattern())
        )


def run_stream(
    stream_source: StreamSource,
    warehouse: Warehouse,
    stream_name: str,
    write_batch: Callable[[DataFrame, Batch], None],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Pass each micro-batch of new or updated rows to ``write_batch``, resuming from the warehouse checkpoint.

    The last batch may be replayed after a restart; use :meth:`Warehouse.has_published` to detect this.
    """
    interval = stream_source.pace.every
    while True:
        files_at_start = stream_source.files()
        writer = (
            transform(stream_source.stream())
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation", f"{warehouse.root}/_checkpoints/{stream_name}"
            )
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .foreachBatch(
                lambda batch_df, batch_id: write_batch(
                    batch_df, Batch(stream_name, batch_id)
                )
            )
        )
        query = _start_query(warehouse.spark, writer)
        try:
            # A query's input directories are fixed at startup, so a long-running query is restarted for each new load.
            while not (
                interval
                and stream_source.files() != files_at_start
                and not query.status["isTriggerActive"]
            ):
                if query.awaitTermination(_POLL_INTERVAL_SECONDS):
                    return
        finally:
            query.stop()


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with the RocksDB state store unless another is configured, then restore the session config."""
    with _QUERY_START_LOCK:
        missing_keys = [
            key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None
        ]
        for key in missing_keys:
            spark.conf.set(key, _STATE_STORE_CONF[key])
        try:
            return writer.start()
        finally:
            for key in missing_keys:
                spark.conf.unset(key)
