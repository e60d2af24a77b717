"""Aggregate functions whose results are independent of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    min_by,
    sort_array,
    struct,
    try_divide,
)


def total(amount_col: str) -> Column:
    """Sum a decimal column, widening it so the result has the full 38 digits of precision."""
    return F.sum(col(amount_col).cast("decimal(28,4)"))


def safe_mean(amount_total: Column, count: Column) -> Column:
    """Divide an exact total by a count, returning a double, or null if the count is zero."""
    return try_divide(amount_total.cast("double"), count)


def mean(amount_col: str) -> Column:
    """Return the mean of a decimal column. ``avg`` would limit it to eight decimal places."""
    return safe_mean(total(amount_col), F.count(amount_col))


def most_frequent(value_col: str, count_col: str = "count") -> Column:
    """Return the mode of pre-counted values, breaking ties by the smallest value."""
    return min_by(value_col, struct(-col(count_col), value_col))


def collect_ordered_list(value_col: str, by: str) -> Column:
    """Collect values into an array sorted by another column. Intended for small groups."""
    return sort_array(collect_list(struct(by, value_col)))[value_col]


def count_label(column: str, label: str) -> Column:
    """Count the rows where a column equals the given label."""
    return count_if(col(column) == label)
