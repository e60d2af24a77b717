"""A directory of tables with atomic multi-table overwrites and appends.

Overwriting a Parquet directory deletes the old table before the new one is complete, and cannot span
multiple tables. Data is therefore written to a new directory first, then published by committing a small
manifest that lists the current directories of every table::

    root/jobs/<id>/part-*.parquet
    root/_manifests/0000000007.json

A job that stops before publishing leaves no changes visible to readers. Files are never deleted.
A table missing from the manifest falls back to ``root/<name>.parquet``, so a directory of plain Parquet files
is also a valid warehouse. Only one application may write to a warehouse at a time; this is not enforced.
"""

import dataclasses
import json
import logging
import os.path
import uuid
from collections.abc import Iterable, Mapping, Sequence
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from jobmart.errors import IntegrityError, MissingInputError
from jobmart.schemas import TABLE_SCHEMAS
from jobmart.session import run_concurrently
from jobmart.sources.files import SharedPath, glob_escaped, create_scratch_dir

log = logging.getLogger(__name__)

_FORMAT_OPTIONS = {
    # By default, Spark's JSON writer drops null fields and truncates timestamps to milliseconds.
    "json": {
        "ignoreNullFields": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
    # Hex keys account for most of the model's size. Zstandard halves them, while Snappy does not compress them.
    "parquet": {"compression": "zstd"},
}
# Streaming queries in the same application commit from multiple threads.
_COMMIT_LOCK = Lock()


@dataclasses.dataclass(frozen=True)
class Files:
    """The location of a table's data files. ``rows`` is the row count, known for files written by this run."""

    folders: tuple[str, ...]
    schema: StructType | None = None
    format: str = "parquet"
    rows: int | None = None

    def followed_by(self, other: "Files") -> "Files":
        """Return these files combined with newly written files that have the same columns."""
        rows = None if self.rows is None else self.rows + other.rows
        return (
            dataclasses.replace(self, folders=self.folders + other.folders, rows=rows)
            if other.rows
            else self
        )

    def without_columns(self, *names: str) -> "Files":
        """Return the same files with the given columns dropped from the read schema."""
        pruned_schema = StructType(
            [field for field in self.schema if field.name not in names]
        )
        return dataclasses.replace(self, schema=pruned_schema)

    def pattern(self) -> str:
        """Return one glob pattern matching all directories, for readers that accept a single path."""
        parent = os.path.commonprefix(self.folders).rpartition("/")[0]
        subdirs = ",".join(
            glob_escaped(folder.removeprefix(f"{parent}/")) for folder in self.folders
        )
        return f"{glob_escaped(parent)}/{{{subdirs}}}"


class Batch(NamedTuple):
    """Identifies a streaming micro-batch. It is committed with the batch's data so that replays can be detected."""

    stream: str
    number: int


class Warehouse:
    """A snapshot of the tables in a directory, taken when opened and updated with this instance's own commits.

    If ``root`` is omitted, an empty scratch directory is used and deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            create_scratch_dir(spark) if root is None else SharedPath(spark, root)
        )
        self._manifest = self._latest_manifest()

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return (
            name in self._manifest["tables"] or (self.root / f"{name}.parquet").exists()
        )

    def published(self) -> list[str]:
        """Return the sorted names of the tables in the manifest."""
        return sorted(self._manifest["tables"])

    def files(self, name: str) -> Files:
        """Return a table's current data files."""
        entry = self._manifest["tables"].get(name)
        if entry:
            schema = entry["schema"] and StructType.fromJson(entry["schema"])
            return Files(tuple(entry["folders"]), schema, entry["format"])
        if not self.has(name):
            raise MissingInputError(f"there is no table {name} in {self.root}")
        return Files((f"{self.root}/{name}.parquet",), TABLE_SCHEMAS.get(name))

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, if any. Extra columns are dropped and missing columns are null."""
        files = self.files(name)
        return self.load(
            dataclasses.replace(files, schema=TABLE_SCHEMAS.get(name, files.schema))
        )

    def read_or_start_from(self, fallback: "Warehouse", name: str) -> DataFrame:
        """Read a table that is about to be rewritten. If absent, read it from ``fallback`` or return it empty."""
        source = next(
            (warehouse for warehouse in (self, fallback) if warehouse.has(name)), None
        )
        return (
            source.read(name) if source else self.load(Files((), TABLE_SCHEMAS[name]))
        )

    def read_as_found(self, name: str) -> DataFrame:
        """Read a table with its stored schema, so that missing or extra columns can be detected."""
        files = self.files(name)
        return self.load(
            files
            if name in self._manifest["tables"]
            else dataclasses.replace(files, schema=None)
        )

    def load(self, files: Files) -> DataFrame:
        """Load data files into a DataFrame, whether or not they have been published."""
        options = _FORMAT_OPTIONS.get(files.format, {})
        return self.spark.read.load(
            list(map(glob_escaped, files.folders)),
            files.format,
            files.schema,
            **options,
        )

    def new_folder(self, name: str) -> str:
        """Return a unique path for the next version of a table or model."""
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    def write(
        self,
        name: str,
        rows: DataFrame,
        format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> Files:
        """Write rows to a new directory. They are not visible to readers until published."""
        output_dir = self.new_folder(name)
        observation = Observation()
        writer = rows.observe(observation, count("*").alias("rows")).write
        writer.save(
            output_dir,
            format,
            partitionBy=list(partition_by) or None,
            **_FORMAT_OPTIONS.get(format, {}),
        )
        return Files((output_dir,), rows.schema, format, observation.get["rows"])

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, Files]:
        """Write multiple tables concurrently without publishing them."""
        return run_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def publish(self, tables: Mapping[str, Files], batch: Batch | None = None) -> None:
        """Atomically replace the contents of the tables with the given files."""
        self._commit(tables, batch)
        for name, files in tables.items():
            row_count_suffix = "" if files.rows is None else f" with {files.rows} rows"
            log.info("published %s%s in %s", name, row_count_suffix, self.root)

    def replace(
        self, name: str, rows: DataFrame, batch: Batch | None = None
    ) -> DataFrame:
        """Overwrite a table and return it as read back from storage."""
        self.publish({name: self.write(name, rows)}, batch)
        return self.read(name)

    def append(
        self, new_files: Mapping[str, Files], batch: Batch | None = None
    ) -> None:
        """Atomically append written files to their tables. New tables and new columns are allowed."""
        self._commit(
            {name: self._extended(name, files) for name, files in new_files.items()},
            batch,
        )
        for name, files in new_files.items():
            log.info("inserted %d rows into %s", files.rows, name)

    def create_if_absent(self, schemas: Mapping[str, StructType]) -> None:
        """Create empty tables with the given schemas, skipping those that already exist."""
        self._commit(
            {
                name: Files((), schema)
                for name, schema in schemas.items()
                if not self.has(name)
            },
            None,
        )

    def adopt(self, other: "Warehouse", names: Iterable[str]) -> None:
        """Copy the named tables that exist in ``other`` but not in this warehouse."""
        missing_tables = [
            name for name in names if other.has(name) and not self.has(name)
        ]
        self.publish(
            self.write_all({name: other.read(name) for name in missing_tables})
        )

    def has_published(self, batch: Batch) -> bool:
        """Return whether this micro-batch has already been committed."""
        return batch.number <= self._manifest["batches"].get(batch.stream, -1)

    def _extended(self, name: str, new_files: Files) -> Files:
        if not self.has(name):
            return new_files
        existing_files = self.files(name)
        schema = existing_files.schema or self.load(existing_files).schema
        if (
            not _get_column_types(schema).items()
            <= _get_column_types(new_files.schema).items()
        ):
            raise IntegrityError(f"the rows to add to {name} do not have its columns")
        return dataclasses.replace(existing_files, schema=new_files.schema).followed_by(
            new_files
        )

    def _commit(self, tables: Mapping[str, Files], batch: Batch | None) -> None:
        """Commit a new manifest version based on the latest one."""
        entries = {name: _build_manifest_entry(files) for name, files in tables.items()}
        batch_ids = {batch.stream: batch.number} if batch else {}
        if not entries and not batch_ids:
            return
        with _COMMIT_LOCK:
            manifest = self._latest_manifest()
            manifest["version"] += 1
            manifest["tables"] |= entries
            manifest["batches"] |= batch_ids
            if not (
                self.root / f"_manifests/{manifest['version']:010d}.json"
            ).create_text(json.dumps(manifest)):
                raise IntegrityError(
                    f"nothing was published, as another application is writing to {self.root}"
                )
        self._manifest["tables"] |= entries
        self._manifest["batches"] |= batch_ids

    def _latest_manifest(self) -> dict:
        manifest_dir = self.root / "_manifests"
        file_name = manifest_dir.last_name("*.json")
        return (
            json.loads((manifest_dir / file_name).read_text())
            if file_name
            else {"version": 0, "tables": {}, "batches": {}}
        )


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from a consistent snapshot of a warehouse."""
    warehouse = Warehouse(spark, root)
    return [warehouse.read(name) for name in names]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a single table from a warehouse."""
    return Warehouse(spark, root).read(name)


def _build_manifest_entry(files: Files) -> dict:
    schema = files.schema and files.schema.jsonValue()
    return {"folders": list(files.folders), "format": files.format, "schema": schema}


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
