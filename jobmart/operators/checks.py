"""Declarative data quality checks, and a runner that isolates errors so one check cannot block the others."""

import json
import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from jobmart.errors import IntegrityError, JobmartError
from jobmart.operators.dedup import count_by_key, find_orphan_keys
from jobmart.operators.intermediate import create_local_df
from jobmart.session import run_concurrently

log = logging.getLogger(__name__)

TableReader = Callable[[str], DataFrame]

PASS = "PASS"
FAIL = "FAIL"
INFO = "INFO"
ERROR = "ERROR"
FAILING_STATUSES = (FAIL, ERROR)


@dataclass(frozen=True)
class Measure:
    """A SQL aggregate that evaluates to a single integer for a table.

    If ``per_key`` (a SQL expression) is set, the aggregate runs over one row per distinct key, with columns
    ``key_value`` and ``occurrences``. If ``absent_from`` is also set, it runs only over the non-null
    keys that are missing from the column of the same name in that table.
    """

    aggregate: str
    per_key: str | None = None
    absent_from: str | None = None


@dataclass(frozen=True)
class Check:
    """A table measure and its allowed bounds. A check without bounds is informational only."""

    name: str
    table: str
    measure: Measure
    at_least: int | None = None
    at_most: int | None = None

    def status(self, observed: int | None) -> str:
        """Return the status for an observed value; ``None`` means the measure could not be computed."""
        if observed is None:
            return ERROR
        if self.at_least is None and self.at_most is None:
            return INFO
        too_low = self.at_least is not None and observed < self.at_least
        too_high = self.at_most is not None and observed > self.at_most
        return FAIL if too_low or too_high else PASS


class CheckResult(NamedTuple):
    """One row of a check report."""

    check_name: str
    table_name: str
    observed: int | None
    status: str


ROW_COUNT = Measure("count(*)")


def count_where(condition: str) -> Measure:
    """Build a measure that counts rows matching a SQL condition."""
    return Measure(f"count_if({condition})")


def count_nulls(column: str) -> Measure:
    """Build a measure that counts rows where a column is null."""
    return count_where(f"{column} IS NULL")


def count_null_or_empty(column: str) -> Measure:
    """Build a measure that counts rows where a string column is null or empty, without trimming."""
    return count_where(f"ifnull({column}, '') = ''")


def count_duplicate_keys(key: str) -> Measure:
    """Build a measure that counts non-null key values occurring more than once."""
    return Measure("count_if(key_value IS NOT NULL AND occurrences > 1)", per_key=key)


def count_primary_key_violations(key: str) -> Measure:
    """Build a measure of row count minus distinct non-null keys, which is zero only for a valid primary key."""
    return Measure("ifnull(sum(occurrences), 0) - count(key_value)", per_key=key)


def count_orphan_rows(column: str, parent_table: str) -> Measure:
    """Build a measure that counts rows whose non-null foreign key has no match in the parent table."""
    return Measure(
        "ifnull(sum(occurrences), 0)", per_key=column, absent_from=parent_table
    )


def parse_checks_json(text: str) -> list[Check]:
    """Parse checks from a JSON array of objects with the fields of :class:`Check` and :class:`Measure`."""
    return [
        Check(**entry | {"measure": Measure(**entry["measure"])})
        for entry in json.loads(text)
    ]


def run_checks(
    spark: SparkSession, read_table: TableReader, checks: Sequence[Check]
) -> list[CheckResult]:
    """Run checks and return their results in input order.

    Checks over the same rows share one scan, as do all :func:`count_orphan_rows` checks on a table. Scans run
    concurrently. If a shared scan fails, its checks are retried individually, so only the broken ones report ``ERROR``.
    """
    scans = defaultdict(list)
    for check in checks:
        measure = check.measure
        scan_key = (
            "references"
            if _is_orphan_count(measure)
            else (measure.per_key, measure.absent_from)
        )
        scans[check.table, scan_key].append(check)
    scan_results = run_concurrently(
        spark, lambda scan: _compute_measures_isolated(read_table, scans[scan]), scans
    )
    observed = {
        check: value
        for scan_result in scan_results.values()
        for check, value in scan_result.items()
    }

    results = [
        CheckResult(
            check.name, check.table, observed[check], check.status(observed[check])
        )
        for check in checks
    ]
    for result in results:
        level = logging.WARNING if result.status in FAILING_STATUSES else logging.INFO
        log.log(
            level,
            "check %s observed %s: %s",
            result.check_name,
            result.observed,
            result.status,
        )
    return results


def report(spark: SparkSession, results: Iterable[CheckResult]) -> DataFrame:
    """Convert check results to a DataFrame."""
    return create_local_df(
        spark,
        results,
        "check_name string, table_name string, observed bigint, status string",
    )


def enforce_checks(
    spark: SparkSession, read_table: TableReader, checks: Sequence[Check]
) -> None:
    """Run checks and raise :class:`IntegrityError` if any of them fails or cannot run."""
    failed = [
        result.check_name
        for result in run_checks(spark, read_table, checks)
        if result.status in FAILING_STATUSES
    ]
    if failed:
        raise IntegrityError(f"failed checks: {', '.join(failed)}")


def _compute_measures_isolated(
    read_table: TableReader, checks: list[Check]
) -> dict[Check, int | None]:
    try:
        return _compute_measures(read_table, checks)
    except (JobmartError, PySparkException, Py4JJavaError) as error:
        if len(checks) > 1:
            return {
                check: _compute_measures_isolated(read_table, [check])[check]
                for check in checks
            }
        log.error("check %s could not run: %s", checks[0].name, _summarize_error(error))
        return {checks[0]: None}


def _compute_measures(
    read_table: TableReader, checks: list[Check]
) -> dict[Check, int | None]:
    df = read_table(checks[0].table)
    first_measure = checks[0].measure
    aggregates = [check.measure.aggregate for check in checks]
    if _is_orphan_count(first_measure):
        foreign_keys = {
            f"key_{index}": check.measure for index, check in enumerate(checks)
        }
        df = _find_orphan_keys(df, read_table, foreign_keys)
        aggregates = [
            f"ifnull(sum(occurrences) FILTER (WHERE {name} IS NOT NULL), 0)"
            for name in foreign_keys
        ]
    elif first_measure.absent_from:
        df = _find_orphan_keys(df, read_table, {"key_value": first_measure})
    elif first_measure.per_key:
        df = count_by_key(df, expr(first_measure.per_key))
    (values,) = df.agg(
        *(expr(aggregate).cast("bigint") for aggregate in aggregates)
    ).collect()
    return dict(zip(checks, values, strict=True))


def _is_orphan_count(measure: Measure) -> bool:
    return bool(measure.absent_from) and measure == count_orphan_rows(
        measure.per_key, measure.absent_from
    )


def _find_orphan_keys(
    df: DataFrame, read_table: TableReader, foreign_keys: Mapping[str, Measure]
) -> DataFrame:
    """Return the orphaned key values of each measure, in a column named by its entry in ``foreign_keys``."""
    keys_df = df.select(
        *(expr(measure.per_key).alias(name) for name, measure in foreign_keys.items())
    )
    parents = {
        name: read_table(fk.absent_from).select(fk.per_key).toDF(name)
        for name, fk in foreign_keys.items()
    }
    return find_orphan_keys(keys_df, parents)


def _summarize_error(error: Exception) -> str:
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]
