"""Helpers for building small test tables and comparing results regardless of row order."""

import csv
import hashlib
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from jobmart.schemas import MODEL_TABLES, TABLE_SCHEMAS
from jobmart.sources.warehouse import read_table

INPUT_TABLES = ("raw_postings", "posting_files", "staging_jobs", *MODEL_TABLES)


def get_sample_folder(name: str) -> str:
    """Return the path of the named sample dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def write_parquet(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows to Parquet with the table's declared schema, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table])), path
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to a source folder and return its path. Omitted tables are written empty."""
    for name in INPUT_TABLES:
        write_parquet(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


class LandingZone:
    """A source folder that simulates incremental delivery of one table as three files."""

    def __init__(self, folder: Path, source: str, table: str):
        self.source = str(folder)
        self._folder = folder / f"{table}.parquet"
        self._table = table
        self._rows = sorted(
            read_table_rows(source, table), key=lambda row: next(iter(row.values()))
        )
        self._folder.mkdir(parents=True)
        write_parquet(
            folder / "skills.parquet", "skills", read_table_rows(source, "skills")
        )

    def deliver(self, *parts: int) -> None:
        for part in parts:
            path = self._folder.parent / f"{part}.parquet"
            row_count = len(self._rows)
            write_parquet(
                path,
                self._table,
                self._rows[part * row_count // 3 : (part + 1) * row_count // 3],
            )
            os.utime(path, (path.stat().st_mtime + part,) * 2)
            path.rename(self._folder / path.name)


def write_csv(path: Path, rows: Iterable[Mapping], columns: Sequence[str]) -> str:
    """Write a CSV file with a header row and CRLF line endings, and return its path."""
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def read_table_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_sql(folder: str, sql: str, tables: Iterable[str] = INPUT_TABLES) -> pa.Table:
    """Run a DuckDB query over the tables of a source folder."""
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as a sorted list of tuples."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def read_warehouse_rows(
    spark: SparkSession, root: str, table_names: Iterable[str]
) -> dict[str, list[tuple]]:
    """Return the sorted rows of the given warehouse tables, keyed by table name."""
    return {
        name: collect_sorted_rows(read_table(spark, root, name)) for name in table_names
    }


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows for comparison. Floats are excluded from the sort key because their last digits may differ."""
    return sorted(
        map(tuple, rows),
        key=lambda row: [repr(value) for value in row if not isinstance(value, float)],
    )


def assert_same_rows(result: DataFrame, expected: Iterable[tuple]) -> None:
    actual_rows = collect_sorted_rows(result)
    expected_rows = sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert _rows_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame, folder: str, sql: str) -> None:
    """Assert that the result has the same schema and rows as a DuckDB query."""
    expected = run_sql(folder, sql)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    assert_same_rows(result, collect_sorted_rows(expected))


def _rows_match(actual: tuple, expected: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(actual, expected, strict=True)
    )
