"""Read CSV files of any size that have a header row, using the dialect of :mod:`jobmart.sources.csv_text`.

Spark's CSV reader applies one header and one line separator to all files, provides no record numbers, and reads
each file in a single task in multiline mode. Files are therefore read as text lines, which Spark splits into blocks.
A task cannot tell whether its block starts inside a quoted field, so a first pass counts each block's records for
both cases. Chaining these counts gives the second pass each block's quote state and record offset. Only fragments
of records that span a block boundary are shuffled for reassembly. The driver collects just the headers and one or
two rows of statistics per block, which is comparable in size to Spark's own task list.
"""

import json
import logging
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from itertools import accumulate
from pathlib import PurePosixPath
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    expr,
    from_json,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobmart.errors import MissingInputError
from jobmart.operators.intermediate import create_local_df
from jobmart.session import distribute_package
from jobmart.sources.csv_blocks import RecordJoiner, group_batches_by_block
from jobmart.sources.csv_text import split_record
from jobmart.sources.files import SharedPath

log = logging.getLogger(__name__)

_BLOCK_STATS_SCHEMA = "block long, begins_inside boolean, path string, start long, records long, ends_inside boolean, header binary"
_RECORDS_SCHEMA = "file_id long, file_name string, header_no long, start long, record_no long, src_ord long, record binary"


class CsvFiles(NamedTuple):
    """Parsed CSV ``records`` and, for each column name, the number of files whose header contains it."""

    records: DataFrame
    file_counts: Mapping[str, int]


class _BlockStats(NamedTuple):
    """Statistics for a block under one initial quote state. A record is counted in the block where it ends."""

    block: int
    begins_inside: bool
    path: str
    start: int
    records: int
    ends_inside: bool
    header: bytes | None


class _BlockPlan(NamedTuple):
    """Read plan for a block. The header is record 0, and ``earlier_rows`` counts the records of all preceding files."""

    file_id: int
    file_name: str
    header_no: int
    earlier_rows: int
    first_record_no: int
    survey: _BlockStats
    is_last: bool


def read_csv(spark: SparkSession, path: str) -> CsvFiles:
    """Read a file, directory or glob pattern into one row per record, with its ``fields`` and the file's ``header``.

    If all file stems are distinct integers, they are used as ``file_id``; otherwise files are numbered from 1 in path
    order. ``record_no`` is the 1-based position within a file, and ``src_ord`` numbers all records ordered by
    ``file_id`` and ``record_no``.
    """
    if not SharedPath(spark, path).matches_anything():
        raise MissingInputError(f"there is no CSV input at {path}")
    distribute_package(spark)
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS block",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS start",
        "binary(value) AS line",
    )
    stats_by_file = _resolve_block_stats_by_file(lines_df)
    plans, header_counts = _plan_blocks(
        stats_by_file, _read_headers_by_file(lines_df, stats_by_file)
    )
    headers_df = create_local_df(spark, zip(header_counts), "header binary")
    parsed_headers = [
        fields
        for (fields,) in headers_df.select(
            split_record(expr("make_valid_utf8(string(header))"))
        ).collect()
    ]
    file_counts = Counter()
    for fields, num_files in zip(parsed_headers, header_counts.values(), strict=True):
        file_counts.update(dict.fromkeys(fields, num_files))

    data_df = _records(lines_df, plans).where("record_no > 0")
    records_df = data_df.select(
        "src_ord",
        "file_id",
        "record_no",
        "file_name",
        from_json(lit(json.dumps(parsed_headers)), "array<array<string>>")[
            col("header_no")
        ].alias("header"),
        split_record(expr("make_valid_utf8(string(record))")).alias("fields"),
    )
    return CsvFiles(records_df, file_counts)


def _scan_blocks(lines_df: DataFrame) -> list[_BlockStats]:
    """Compute block statistics for both initial quote states. A file's first block can only start outside quotes."""
    schema = StructType.fromDDL(_BLOCK_STATS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def scan_block(
        block: int, block_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[_BlockStats]:
        joiners = {}
        record_counts = Counter()
        header = None
        for batch in block_batches:
            path = batch["path"][0].as_py()
            start = batch["start"][0].as_py()
            for in_quotes in (False, True) if start else (False,):
                records = joiners.setdefault(
                    in_quotes, RecordJoiner(b"" if in_quotes else None)
                ).add(batch["line"])
                record_counts[in_quotes] += len(records)
                if start == 0 and header is None and len(records):
                    header = records[0].as_py()
        for in_quotes, joiner in joiners.items():
            yield _BlockStats(
                block,
                in_quotes,
                path,
                start,
                record_counts[in_quotes],
                joiner.unfinished is not None,
                header,
            )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stats_rows = [
            stats._asdict()
            for block in group_batches_by_block(batches)
            for stats in scan_block(*block)
        ]
        yield pa.RecordBatch.from_pylist(stats_rows, arrow_schema)

    return [
        _BlockStats(**row)
        for row in lines_df.mapInArrow(scan_partition, schema).toArrow().to_pylist()
    ]


def _resolve_block_stats_by_file(lines_df: DataFrame) -> dict[str, list[_BlockStats]]:
    """Return each file's block statistics in offset order, keeping those for each block's actual quote state."""
    stats_by_file = defaultdict(list)
    for stats in sorted(_scan_blocks(lines_df), key=lambda stats: stats.start):
        file_stats = stats_by_file[stats.path]
        if not file_stats or (
            file_stats[-1].start < stats.start
            and file_stats[-1].ends_inside == stats.begins_inside
        ):
            file_stats.append(stats)
    return stats_by_file


def _read_headers_by_file(
    lines_df: DataFrame, stats_by_file: Mapping[str, Sequence[_BlockStats]]
) -> dict[str, bytes | None]:
    """Return each file's header. A header that does not end in the first block is read from the blocks it spans."""
    paths = list(stats_by_file)
    headers = {path: file_stats[0].header for path, file_stats in stats_by_file.items()}
    plans = {}
    for file_index, path in enumerate(paths):
        if headers[path] is None:
            file_plans = _plan_file_blocks(stats_by_file[path], file_index, path, 0, 0)
            plans |= {
                block: plan
                for block, plan in file_plans.items()
                if plan.first_record_no == 0
            }
    if plans:
        headers_df = _records(_filter_planned_lines(lines_df, plans), plans).where(
            "record_no = 0"
        )
        headers |= {
            paths[row.file_id]: bytes(row.record) for row in headers_df.collect()
        }
    return headers


def _plan_blocks(
    stats_by_file: Mapping[str, Sequence[_BlockStats]],
    headers_by_file: Mapping[str, bytes | None],
) -> tuple[dict[int, _BlockPlan], Counter[bytes]]:
    """Return the read plan for each block and the file count for each distinct header, in ``header_no`` order."""
    plans = {}
    header_counts = Counter()
    header_numbers = {}
    row_offset = 0
    for file_id, path in _assign_file_ids(stats_by_file):
        if has_unclosed_quote := stats_by_file[path][-1].ends_inside:
            log.warning(
                "%s ends within quotes, so its last field runs to the end of the file",
                path,
            )
        if header := headers_by_file[path]:
            header_counts[header] += 1
            header_no = header_numbers.setdefault(header, len(header_numbers))
            plans |= _plan_file_blocks(
                stats_by_file[path],
                file_id,
                _get_file_name(path),
                header_no,
                row_offset,
            )
            row_offset += (
                sum(stats.records for stats in stats_by_file[path])
                + has_unclosed_quote
                - 1
            )
    return plans, header_counts


def _plan_file_blocks(
    file_stats: Sequence[_BlockStats], *file_metadata: int | str
) -> dict[int, _BlockPlan]:
    record_offsets = accumulate((stats.records for stats in file_stats[:-1]), initial=0)
    return {
        stats.block: _BlockPlan(
            *file_metadata, record_offset, stats, stats is file_stats[-1]
        )
        for stats, record_offset in zip(file_stats, record_offsets, strict=True)
    }


def _assign_file_ids(paths: Collection[str]) -> list[tuple[int, str]]:
    stems = {path: _get_file_name(path).partition(".")[0] for path in paths}
    paths_by_id = {
        int(stem): path
        for path, stem in stems.items()
        if re.fullmatch(r"-?[0-9]+", stem)
    }
    if len(paths_by_id) == len(paths) and all(
        -(2**63) <= file_id < 2**63 for file_id in paths_by_id
    ):
        return sorted(paths_by_id.items())
    return list(enumerate(sorted(paths, key=unquote), 1))


def _get_file_name(path: str) -> str:
    return unquote(PurePosixPath(path).name)


def _filter_planned_lines(
    lines_df: DataFrame, plans: Mapping[int, _BlockPlan]
) -> DataFrame:
    paths = {plan.survey.path for plan in plans.values()}
    return lines_df.where(col("path").isin(paths) & col("block").isin(list(plans)))


def _records(lines_df: DataFrame, plans: Mapping[int, _BlockPlan]) -> DataFrame:
    """Return the numbered records of the planned blocks, including headers."""
    complete_df = _extract_numbered_records(
        lines_df, plans, _iter_complete_records
    ).drop("start")
    fragment_plans = {
        block: plan
        for block, plan in plans.items()
        if plan.survey.begins_inside or plan.survey.ends_inside
    }
    if not fragment_plans:
        return complete_df
    fragments_df = _extract_numbered_records(
        _filter_planned_lines(lines_df, fragment_plans),
        fragment_plans,
        _iter_record_fragments,
    )
    sorted_fragments = sort_array(
        collect_list(struct("start", col("record").cast("string").alias("text")))
    )
    reassembled_record = (
        array_join(sorted_fragments["text"], "").cast("binary").alias("record")
    )
    return complete_df.unionByName(
        fragments_df.groupBy(complete_df.drop("record").columns).agg(reassembled_record)
    )


def _iter_complete_records(
    plan: _BlockPlan, batches: Iterator[pa.Array]
) -> Iterator[tuple[int, pa.Array]]:
    """Yield batches of records fully contained in a block, each with its first record number."""
    is_continuation = plan.survey.begins_inside
    joiner = RecordJoiner(b"" if is_continuation else None)
    record_no = plan.first_record_no
    for records in map(joiner.add, batches):
        num_skipped = int(is_continuation and record_no == plan.first_record_no)
        yield record_no + num_skipped, records[num_skipped:]
        record_no += len(records)


def _iter_record_fragments(
    plan: _BlockPlan, batches: Iterator[pa.Array]
) -> Iterator[tuple[int, pa.Array]]:
    """Yield a block's fragments of records that span its boundaries, each with its record number."""
    is_continuation = plan.survey.begins_inside
    joiner = RecordJoiner(b"" if is_continuation else None)
    for records in map(joiner.add, batches):
        if is_continuation and len(records):
            yield plan.first_record_no, records[:1]
            is_continuation = False
    if fragment := joiner.unfinished:
        yield plan.first_record_no + plan.survey.records, pa.array(
            [fragment + b'"' if plan.is_last else fragment]
        )


def _extract_numbered_records(
    lines_df: DataFrame,
    plans: Mapping[int, _BlockPlan],
    iter_records: Callable[..., Iterator[tuple[int, pa.Array]]],
) -> DataFrame:
    broadcast_plans = lines_df.sparkSession.sparkContext.broadcast(plans)

    def assign_record_numbers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, block_batches in group_batches_by_block(batches):
            if plan := broadcast_plans.value.get(block):
                block_metadata = {
                    name: getattr(plan, name) for name in plan._fields[:3]
                } | {"start": plan.survey.start}
                for record_no, records in iter_records(
                    plan, (batch["line"] for batch in block_batches)
                ):
                    record_numbers = np.arange(record_no, record_no + len(records))
                    metadata_cols = {
                        name: pa.repeat(value, len(records))
                        for name, value in block_metadata.items()
                    }
                    record_cols = {
                        "record_no": record_numbers,
                        "src_ord": plan.earlier_rows + record_numbers,
                        "record": records,
                    }
                    yield pa.record_batch(metadata_cols | record_cols)

    return lines_df.select("block", "line").mapInArrow(
        assign_record_numbers, _RECORDS_SCHEMA
    )
