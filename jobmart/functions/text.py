"""Column helpers for missing values, whitespace and string arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    btrim,
    coalesce,
    create_map,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    split,
    transform,
    when,
)

# Every code point that has the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Strings that spreadsheets and DataFrame libraries write for missing values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

WORD_PATTERN = r"[\p{L}\p{N}]+"


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null or empty. Whitespace-only strings are not considered blank."""
    return coalesce(text, lit("")) == ""


def is_missing_marker(cell: Column) -> Column:
    """Check whether a cell exactly matches a missing-value marker."""
    # A single literal that Spark constant-folds into an array is much faster to plan than one literal per marker.
    return array_contains(split(lit(",".join(MISSING_MARKERS)), ","), cell)


def marker_to_null(cell: Column) -> Column:
    """Replace missing-value markers with null."""
    return when(~is_missing_marker(cell), cell)


def strip_items(items: Column | str) -> Column:
    """Strip surrounding whitespace from each item in an array."""
    return transform(items, strip)


def clean_items(items: Column | str) -> Column:
    """Strip and deduplicate array items, dropping null and empty ones. A null array becomes an empty array."""
    blank_values = array(lit(""), lit(None))
    return array_except(strip_items(null_to_empty_list(items)), blank_values)


def null_to_empty_list(items: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(items, array())


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric words."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def create_string_map(**values: Column) -> Column:
    """Build a map from each keyword to its value cast to string. Explode it to unpivot columns into rows."""
    return create_map(
        *(
            part
            for name, value in values.items()
            for part in (lit(name), value.cast("string"))
        )
    )


def quoted_name(name: str) -> str:
    """Quote an identifier so Spark treats any dots, spaces or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"
