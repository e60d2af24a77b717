"""Parse booleans, timestamps and decimals from strings. Invalid input yields null, regardless of ANSI mode."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    when,
)
from pyspark.sql.types import DecimalType

from jobmart.functions.text import strip

# Accepted boolean strings, in lowercase. Spark's built-in cast would also accept "y" and "n".
TRUE_WORDS = ("true", "t", "yes", "1")
FALSE_WORDS = ("false", "f", "no", "0")

_MONTH_FIRST_DATE = r"^(\d\d)/(\d\d)/(\d{4})"
_ISO_TIMESTAMP = r"^(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?\z"
_DECIMAL_NUMBER = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def flag_or_null(cell: Column) -> Column:
    """Parse a boolean, ignoring case and surrounding whitespace. Unrecognized values become null."""
    normalized = lower(strip(cell))
    return when(normalized.isin(*TRUE_WORDS), True).when(
        normalized.isin(*FALSE_WORDS), False
    )


def parse_nullable_flag(cell: Column) -> Column:
    """Return true for a ``TRUE_WORDS`` value (without trimming), null for null, and false otherwise."""
    return lower(cell).isin(*TRUE_WORDS)


def parse_flag_or_false(cell: Column) -> Column:
    """Return true for a ``TRUE_WORDS`` value (without trimming), and false for anything else, including null."""
    return null_to_false(parse_nullable_flag(cell))


def null_to_false(flag: Column | str) -> Column:
    """Replace null with false in a boolean column."""
    return coalesce(flag, lit(False))


def parse_timestamp(cell: Column) -> Column:
    """Parse a ``TIMESTAMP_NTZ`` from ``yyyy-MM-dd`` or ``MM/dd/yyyy`` with an optional ``HH:mm:ss[.ffffff]``.

    The format is validated first because Spark's cast also accepts partial dates and drops time zone offsets.
    """
    iso_text = regexp_replace(strip(cell), _MONTH_FIRST_DATE, "$3-$1-$2")
    return regexp_extract(iso_text, _ISO_TIMESTAMP, 0).try_cast("timestamp_ntz")


def parse_decimal(cell: Column, decimal_type: DecimalType) -> Column:
    """Parse a decimal with optional sign and exponent, rounding half away from zero. Return null on overflow."""
    text = strip(cell)
    # Treat tiny values as zero: casting 1e-999999999 to decimal would compute a billion digits.
    underflows = F.abs(text.try_cast("double")) < 10.0 ** -(decimal_type.scale + 1)
    number = when(underflows, "0").otherwise(text)
    return when(text.rlike(_DECIMAL_NUMBER), number).try_cast(
        decimal_type.simpleString()
    )


def bigint_array(numbers: Iterable[int]) -> Column:
    """Build an array literal in a single JVM call instead of one call per element."""
    return expr(f"array({', '.join(f'{number}L' for number in numbers)})").cast(
        "array<bigint>"
    )
