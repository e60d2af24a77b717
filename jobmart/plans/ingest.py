"""Ingest scraped CSV files into the typed staging table."""

import logging
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    isnull,
    lit,
    posexplode,
    raise_error,
    size,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)

from jobmart.functions.nested import parse_list, to_uniform_json
from jobmart.functions.scalars import flag_or_null, parse_decimal, parse_timestamp
from jobmart.functions.text import (
    empty_to_null,
    is_blank,
    marker_to_null,
    quoted_name,
    strip,
    create_string_map,
)
from jobmart.operators.combine import union_all
from jobmart.operators.intermediate import (
    materialize,
    create_local_df,
    repartition_small_input,
)
from jobmart.operators.numbering import with_row_number
from jobmart.schemas import (
    FLAG_COLUMNS,
    MONEY,
    POSTING_COLUMNS,
    RECORD_KEY,
    SALARY_COLUMNS,
    TABLE_SCHEMAS,
    STAGING_LINEAGE_SCHEMA,
)
from jobmart.sources.catalog import follow_staging
from jobmart.sources.csv_files import read_csv
from jobmart.sources.csv_text import parse_header, explode_csv_records
from jobmart.sources.warehouse import Files, Warehouse, read_table

log = logging.getLogger(__name__)

STAGING = "staging_jobs"
OVERLONG = "overlong_records"
# Upper bound on the record count of any file that fits in a single string value.
POSITIONS_PER_FILE = 2**31
_POSITION_COLUMNS = ("src_ord", *RECORD_KEY)

# Parsers by column. A strict load rejects the whole batch if any value in these columns fails to parse.
_STRICT_PARSERS = {
    "job_posted_date": parse_timestamp,
    **dict.fromkeys(SALARY_COLUMNS, lambda cell: parse_decimal(cell, MONEY)),
}
_CELL_PARSERS = {
    **_STRICT_PARSERS,
    **dict.fromkeys(FLAG_COLUMNS, flag_or_null),
    "job_skills": parse_list,
    "job_type_skills": to_uniform_json,
}


def posting_cells(raw: DataFrame, *keep: str) -> DataFrame:
    """Select the ``keep`` columns and the 17 posting columns as strings.

    Missing columns and null markers become null.
    """
    null_string = lit(None).cast("string")
    cells = [
        (marker_to_null(raw[name]) if name in raw.columns else null_string).alias(name)
        for name in POSTING_COLUMNS
    ]
    return raw.select(*keep, *cells)


def type_postings(cells: DataFrame) -> DataFrame:
    """Parse the posting columns into their staging types. Unparseable values become null and no row is dropped."""
    return cells.withColumns(
        {
            name: parse(cells[name])
            for name, parse in _CELL_PARSERS.items()
            if name in cells.columns
        }
    )


def find_unparseable_cells(cells: DataFrame) -> DataFrame:
    """Return the non-blank date and salary cells that fail to parse."""
    failures = {
        name: when(parse(cells[name]).isNull(), cells[name])
        for name, parse in _STRICT_PARSERS.items()
    }
    exploded = cells.select(
        "src_ord",
        explode(create_string_map(**failures)).alias("column_name", "cell_text"),
    )
    return exploded.where(strip("cell_text") != "")


def ingest_csv(
    spark: SparkSession, csv_path: str, target: str | None = None
) -> DataFrame:
    """Load CSV files with header rows into the typed ``staging_jobs`` table.

    ``src_ord`` is the record's position in the input, unless the files already contain that column. No record is
    dropped: one with more fields than its header cannot be mapped to columns and goes to ``overlong_records``.
    """
    warehouse = Warehouse(spark, target)
    return publish_staging(
        warehouse, write_records(warehouse, read_csv_records(spark, csv_path))
    )


def ingest_csv_strict(
    spark: SparkSession, csv_path: str, target: str | None = None
) -> DataFrame:
    """Load CSV files only if every date and salary parses; return the unparseable cells."""
    warehouse = Warehouse(spark, target)
    records = read_csv_records(spark, csv_path)
    cells = _extract_columns(records.where(~_has_extra_fields()), {}, "src_ord")
    return _load_if_parseable(
        warehouse, cells, lambda: write_records(warehouse, records)
    )


def ingest_staging_strict(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load ``raw_postings`` only if every date and salary parses; return the unparseable cells."""
    warehouse = Warehouse(spark, target)
    cells = posting_cells(read_table(spark, source, "raw_postings"), "src_ord")
    return _load_if_parseable(
        warehouse,
        cells,
        lambda: {STAGING: warehouse.write(STAGING, type_postings(cells))},
    )


def read_csv_files(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse ``posting_files`` into the string columns of ``posting_cells``, keeping each record's file and number.

    Records with too many fields are quarantined in the ``overlong_records`` table.
    """
    warehouse = Warehouse(spark, target)
    records = explode_csv_records(
        repartition_small_input(read_table(spark, source, "posting_files"))
    )
    warehouse.publish(
        write_records(
            warehouse, records, table="posting_cells", convert=lambda cells: cells
        )
    )
    return warehouse.read("posting_cells")


def ingest_open_schema(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load ``posting_files`` into a staging table with the union of all header columns; return a column profile."""
    warehouse = Warehouse(spark, target)
    files = read_table(spark, source, "posting_files")
    header_names = files.select(explode(array_distinct(parse_header())).alias("name"))
    file_counts = dict(header_names.groupBy("name").count().collect())
    columns = stage_all_columns(warehouse, parse_ordered_records(files), file_counts)
    return _profile_columns(warehouse.read_as_found(STAGING), columns, file_counts)


def quarantine_postings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Split staging into ``accepted_postings`` and ``quarantined_postings``; return each row's validation result.

    The rules check the three columns that form a posting's natural key.
    """
    rules = {
        "blank_title": is_blank("job_title"),
        "blank_company": is_blank("company_name"),
        "no_date": isnull("job_posted_date"),
    }
    reasons = concat_ws(
        ",", *(when(is_violated, reason) for reason, is_violated in rules.items())
    )
    validated = read_table(spark, source, "staging_jobs").withColumn(
        "reasons", empty_to_null(reasons)
    )

    observation = Observation()
    metrics = [
        count_if(is_violated).alias(reason) for reason, is_violated in rules.items()
    ]
    outputs = {
        "accepted_postings": validated.where("reasons IS NULL").drop("reasons"),
        "quarantined_postings": validated.where("reasons IS NOT NULL").observe(
            observation, *metrics
        ),
    }
    warehouse = Warehouse(spark, target)
    warehouse.publish(warehouse.write_all(outputs))
    log.info("quarantined rows per reason: %s", observation.get)

    results = union_all(map(warehouse.read, outputs))
    return results.select("src_ord", isnull("reasons").alias("accepted"), "reasons")


def read_csv_records(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read CSV files with header rows into records split by field.

    If any header contains ``src_ord``, every record must supply its own value.
    """
    records, header_names = read_csv(spark, csv_path)
    position = coalesce(
        _get_field("src_ord").try_cast("bigint"),
        raise_error("a record has no readable src_ord"),
    )
    return (
        records.withColumn("src_ord", when(~_has_extra_fields(), position))
        if "src_ord" in header_names
        else records
    )


def parse_ordered_records(files: DataFrame, file_offset: int = 0) -> DataFrame:
    """Parse ``posting_files`` rows into records, with ``src_ord`` ordered by ``file_id`` and ``record_no``."""
    file_ranks = with_row_number(
        files.select("file_id").distinct(), ["file_id"], "rank", file_offset
    )
    records = explode_csv_records(
        repartition_small_input(files).join(materialize(file_ranks), "file_id", "left")
    )
    return records.withColumn(
        "src_ord", col("rank") * POSITIONS_PER_FILE + col("record_no")
    )


def write_records(
    warehouse: Warehouse,
    records: DataFrame,
    extra_columns: Mapping[str, str] | None = None,
    table: str = STAGING,
    convert: Callable[[DataFrame], DataFrame] = type_postings,
) -> dict[str, Files]:
    """Write parsed CSV records to a postings table, and those with too many fields to ``overlong_records``.

    ``extra_columns`` maps additional header names to output column names. A single partitioned write separates valid
    from overlong records, so the input is parsed only once.
    """
    position_columns = [name for name in _POSITION_COLUMNS if name in records.columns]
    overlong_struct = when(
        _has_extra_fields(), struct("file_name", "header", "fields")
    ).alias("_overlong")
    rows = _extract_columns(
        records, extra_columns or {}, *position_columns, overlong_struct
    ).withColumn("_fits", isnull("_overlong"))
    observation = Observation()
    observed = convert(rows).observe(observation, count("_overlong").alias("rows"))
    written = warehouse.write(table, observed, partition_by=["_fits"]).without_columns(
        "_fits"
    )

    def get_partition(value: str, row_count: int) -> Files:
        return Files(
            (f"{written.folders[0]}/_fits={value}",) if row_count else (),
            written.schema,
            rows=row_count,
        )

    n_overlong = observation.get["rows"]
    valid = get_partition("true", written.rows - n_overlong)
    overlong = Files((), TABLE_SCHEMAS[OVERLONG], rows=0)
    if n_overlong:
        overlong_rows = warehouse.load(get_partition("false", n_overlong))
        overlong = warehouse.write(
            OVERLONG, overlong_rows.select(*RECORD_KEY, "_overlong.*")
        )
    level = logging.WARNING if n_overlong else logging.INFO
    log.log(
        level,
        "read %d rows and stored %d; set aside %d with too many fields",
        written.rows,
        valid.rows,
        n_overlong,
    )
    return {table: valid.without_columns("_overlong"), OVERLONG: overlong}


def stage_all_columns(
    warehouse: Warehouse, records: DataFrame, header_names: Iterable[str]
) -> dict[str, str]:
    """Overwrite staging with parsed records, keeping only the header columns; return the header-to-column mapping."""
    columns = _map_headers_to_columns(header_names)
    written = write_records(warehouse, records, columns)
    publish_staging(
        warehouse,
        written
        | {
            STAGING: written[STAGING].without_columns(*POSTING_COLUMNS - columns.keys())
        },
    )
    return columns


def publish_staging(warehouse: Warehouse, written: Mapping[str, Files]) -> DataFrame:
    """Publish a load that replaces ``staging_jobs``, refresh the catalog views, and return the stored table."""
    warehouse.publish(written)
    follow_staging(warehouse)
    return warehouse.read(STAGING)


def read_staging_with_lineage(warehouse: Warehouse) -> DataFrame:
    """Read staging with ``file_id`` and ``record_no``, which are null for rows that did not come from a file."""
    return warehouse.load(
        Files(warehouse.files(STAGING).folders, STAGING_LINEAGE_SCHEMA)
    )


def _load_if_parseable(
    warehouse: Warehouse, cells: DataFrame, write: Callable[[], dict[str, Files]]
) -> DataFrame:
    unparseable = find_unparseable_cells(cells)
    if not unparseable.isEmpty():
        log.error("the delivery has unreadable cells and was not loaded")
        return unparseable
    publish_staging(warehouse, write())
    return unparseable.limit(0)


def _extract_columns(
    records: DataFrame, extra_columns: Mapping[str, str], *keep: Column | str
) -> DataFrame:
    columns = {**{name: name for name in POSTING_COLUMNS}, **extra_columns}
    cleaned = records.withColumn("cells", transform("fields", marker_to_null))
    return cleaned.select(
        *keep,
        *(_get_field(name, "cells").alias(column) for name, column in columns.items()),
    )


def _get_field(header_name: str, fields: str = "fields") -> Column:
    return get(fields, array_position("header", header_name) - 1)


def _has_extra_fields() -> Column:
    return size("fields") > size("header")


def _map_headers_to_columns(header_names: Iterable[str]) -> dict[str, str]:
    """Map each header name to a unique column name.

    Parquet column names are resolved case-insensitively, so colliding names get trailing underscores.
    """
    used_names = {"", "_fits", "_overlong", *_POSITION_COLUMNS, *POSTING_COLUMNS}
    columns = {}
    for name in sorted(header_names):
        column = name
        while name not in POSTING_COLUMNS and column.lower() in used_names:
            column += "_"
        used_names.add(column.lower())
        columns[name] = column
    return columns


def _profile_columns(
    staging: DataFrame, columns: dict[str, str], file_counts: dict[str, int]
) -> DataFrame:
    def cast_to_string(column: str) -> Column:
        value = col(quoted_name(column))
        return to_json(value) if column == "job_skills" else value.cast("string")

    values = array(*map(cast_to_string, columns.values())).cast("array<string>")
    value_counts = (
        staging.select(posexplode(values).alias("place", "value"))
        .dropna()
        .groupBy("place", "value")
        .count()
    )
    column_stats = value_counts.groupBy("place").agg(
        F.sum("count").alias("non_null"), count("*").alias("different")
    )

    header_rows = [
        (position, name, file_counts[name]) for position, name in enumerate(columns)
    ]
    headers = create_local_df(
        staging.sparkSession,
        header_rows,
        "place int, column_name string, file_count bigint",
    )
    return headers.join(column_stats, "place", "left").select(
        "column_name",
        "file_count",
        staging.agg(count("*")).scalar().alias("row_count"),
        zeroifnull("non_null").alias("non_null"),
        zeroifnull("different").alias("distinct_values"),
    )
