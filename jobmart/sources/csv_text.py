"""Parse CSV text stored in a string column.

Fields are comma-delimited. A field enclosed in double quotes may contain commas, line breaks and
doubled quotes. Backslashes are literal, lines end in LF or CRLF, and empty lines are skipped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    get,
    length,
    lit,
    locate,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    substr,
    transform,
    when,
)

from jobmart.functions.text import empty_to_null

BYTE_ORDER_MARK = "\ufeff"

# Quoting can only begin at the start of a field. A carriage return is literal unless followed by a line feed.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"


def explode_csv_records(files_df: DataFrame, content_col: str = "content") -> DataFrame:
    """Explode a column of CSV text with a header row into one row per record.

    The content column is replaced by the file's ``header``, the 1-based ``record_no`` and the record's
    ``fields`` array, which may have any length.
    """
    records = regexp_extract_all(strip_byte_order_mark(content_col), lit(_RECORD), 0)
    parsed_df = files_df.withColumn("_records", array_remove(records, ""))
    parsed_df = parsed_df.withColumn("header", split_record(get("_records", 0)))
    data_records = transform(F.slice("_records", 2, size("_records")), split_record)
    exploded_df = parsed_df.select(
        "*", posexplode(data_records).alias("record_no", "fields")
    )
    return exploded_df.withColumn("record_no", col("record_no").cast("long") + 1).drop(
        content_col, "_records"
    )


def parse_header(content_col: str = "content") -> Column:
    """Return the column names from the CSV header, or null if the text is empty."""
    first_record = regexp_extract(
        strip_byte_order_mark(content_col), rf"^(?:\r?\n)*+({_RECORD})", 1
    )
    return split_record(empty_to_null(first_record))


def split_record(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    return transform(raw_fields, _unquote_field)


def strip_byte_order_mark(text_col: str) -> Column:
    """Remove the leading byte order mark (BOM) from a string column, if present."""
    return when(
        col(text_col).startswith(BYTE_ORDER_MARK), substr(text_col, lit(2))
    ).otherwise(col(text_col))


def _unquote_field(field: Column) -> Column:
    """Unquote a field, keeping any text after the closing quote, as Python's and most other CSV readers do."""
    quoted_pattern = f'(?s)^"({_QUOTED_TEXT})"?+(.*)'
    quoted_text = regexp_extract(field, quoted_pattern, 1)
    trailing_text = regexp_extract(field, quoted_pattern, 2)
    closes_at_end = locate('"', field, 2) == length(field)
    return (
        when(~field.startswith('"'), field)
        .when(closes_at_end, substr(field, lit(2), length(field) - 2))
        .otherwise(concat(replace(quoted_text, lit('""'), lit('"')), trailing_text))
    )
