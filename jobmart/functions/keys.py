"""Deterministic hash keys. Keys depend only on column values, so foreign keys can be computed without a join."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnull, xxhash64

# Delimits the parts of a composite key. Left unescaped for compatibility with keys that are already stored.
KEY_SEPARATOR = "||"
_MD5_BYTES = 16


def composite_key_sql(*columns: str) -> str:
    """Build SQL for the MD5 of the columns joined by the separator, treating nulls as empty strings.

    A ``TIMESTAMP_NTZ`` is formatted as ``yyyy-MM-dd HH:mm:ss`` plus any fractional seconds without trailing zeros.
    """
    parts = ", ".join(f"ifnull(CAST({column} AS STRING), '')" for column in columns)
    return f"md5(concat_ws('{KEY_SEPARATOR}', {parts}))"


def composite_key(*columns: str) -> Column:
    """Return :func:`composite_key_sql` as a column expression."""
    return expr(composite_key_sql(*columns))


# A posting's natural key is its title, company and posting timestamp.
JOB_ID_SQL = composite_key_sql("job_title", "company_name", "job_posted_date")


def job_id() -> Column:
    """Compute the hash key of each posting."""
    return expr(JOB_ID_SQL)


def packed_key_sql(key: str) -> str:
    """Build SQL to encode a string key as binary. This halves an MD5's size, which shuffle compression does not.

    Other strings are padded to be longer than an MD5 digest, so distinct keys never collide. Nulls are preserved.
    """
    padded = f"concat(X'{'00' * (_MD5_BYTES + 1)}', binary({key}))"
    is_md5 = (
        f"octet_length({key}) = {2 * _MD5_BYTES} AND lower(hex(unhex({key}))) = {key}"
    )
    return f"if({is_md5}, unhex({key}), {padded})"


def unpacked_key_sql(key: str) -> str:
    """Build SQL to decode a key encoded by :func:`packed_key_sql`."""
    return f"if(length({key}) = {_MD5_BYTES}, lower(hex({key})), string(substring({key}, {_MD5_BYTES + 2})))"


def row_hash(*columns: Column | str) -> Column:
    """Compute a null-safe 64-bit hash of scalar columns, to compare rows without shuffling their values."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return xxhash64(*columns, *map(isnull, columns))
