"""Test that sketch estimates stay within their error bounds, including on tables too large for exact results."""

from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest

from jobmart.analytics import sketches
from jobmart.sources.warehouse import read_table
from tests.support import collect_sorted_rows, read_table_rows, write_parquet


@pytest.fixture(scope="module")
def varied(tmp_path_factory) -> str:
    """Write a dataset whose cardinality exceeds sketch capacity, with values at and just below frequency thresholds."""
    titles = ["at the limit"] * 300 + ["below it"] * 239 + [""] * 20_000
    titles += map(str, range(60_000 - len(titles)))
    rows = [
        {
            "src_ord": index,
            "job_id": str(index),
            "job_title": title,
            "company_id": str(index % 7_000),
            "job_posted_date": datetime(2023 + index % 2, 1 + index % 3, 1),
            "salary_year_avg": Decimal(index * 7_919 % 60_000) / 10_000 + 10**13,
        }
        for index, title in enumerate(titles)
    ]
    data_dir = tmp_path_factory.mktemp("varied")
    for table, part in product(("jobs", "staging_jobs"), range(5)):
        write_parquet(
            data_dir / f"{table}.parquet" / f"{part}.parquet", table, rows[part::5]
        )
    return str(data_dir)


@pytest.fixture(params=["sample", "awkward", "empty", "varied"])
def source(request, monkeypatch) -> str:
    """Parametrize over all datasets, reducing the shard size so that five files span multiple shards."""
    monkeypatch.setattr(sketches, "_PARTITIONS_PER_SHARD", 2)
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_tolerance_and_match_stored_sketches(
    spark, source, target
):
    jobs_by_period = defaultdict(list)
    for job in read_table_rows(source, "jobs"):
        if posted_at := job["job_posted_date"]:
            for period in (f"{posted_at:%Y-%m}", f"{posted_at:%Y}", "all"):
                jobs_by_period[period].append(job)

    actual = collect_sorted_rows(sketches.approx_distinct_counts(spark, source, target))
    assert [row[:2] for row in actual] == sorted(
        (period, len(jobs)) for period, jobs in jobs_by_period.items()
    )
    for period, _, *estimates in actual:
        for column, estimate in zip(
            ("company_id", "job_title"), estimates, strict=True
        ):
            exact_count = len({job[column] for job in jobs_by_period[period]} - {None})
            assert abs(estimate - exact_count) <= 0.05 * exact_count
    assert (
        collect_sorted_rows(
            sketches.estimate_distinct_by_period(
                read_table(spark, target, "monthly_summaries")
            )
        )
        == actual
    )


def test_salary_quantiles_are_observed_values_within_one_percent_rank_error(
    spark, source
):
    salaries_by_group = defaultdict(list)
    for job in read_table_rows(source, "jobs"):
        if job["salary_year_avg"] is not None:
            salaries_by_group[job["job_title_short"], job["search_location"]].append(
                job["salary_year_avg"]
            )

    quantiles_by_group = defaultdict(dict)
    for role, country, pct, salary_count, estimate in collect_sorted_rows(
        sketches.approx_salary_quantiles(spark, source)
    ):
        salaries = salaries_by_group[role, country]
        quantiles_by_group[role, country][pct] = estimate
        assert salary_count == len(salaries) and estimate in salaries
        assert (
            100 * sum(salary < estimate for salary in salaries)
            <= (pct + 1) * salary_count
        )
        assert (
            100 * sum(salary <= estimate for salary in salaries)
            >= (pct - 1) * salary_count
        )
    assert quantiles_by_group.keys() == salaries_by_group.keys()
    for quantiles in quantiles_by_group.values():
        assert list(quantiles) == [10, 25, 50, 75, 90] and list(
            quantiles.values()
        ) == sorted(quantiles.values())


def test_frequent_values_include_all_heavy_hitters_and_exclude_rare_values(
    spark, source
):
    staging_rows = read_table_rows(source, "staging_jobs")
    actual = collect_sorted_rows(sketches.approx_frequent_values(spark, source))
    for column in ("job_title", "company_name", "job_location"):
        exact_counts = Counter(
            row[column] for row in staging_rows if row[column] is not None
        )
        non_null_count = exact_counts.total()
        estimates = {
            value: estimate for name, value, estimate in actual if name == column
        }
        assert {
            value
            for value, count in exact_counts.items()
            if count >= 0.005 * non_null_count
        } <= estimates.keys()
        for value, estimate in estimates.items():
            assert (
                exact_counts[value] >= 0.004 * non_null_count
                and abs(estimate - exact_counts[value]) <= 0.001 * non_null_count
            )
