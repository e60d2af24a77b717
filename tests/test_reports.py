"""Test report edge cases on small datasets with hand-computed expected results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from jobmart.analytics import hiring, pay, skills
from jobmart.plans.delivery_audits import delivery_drift, salary_rate_conflicts
from tests.support import assert_same_rows, write_tables

NEW_YEAR = datetime(2024, 1, 1)
_COLUMN_ALIASES = {
    "role": "job_title_short",
    "time": "job_posted_date",
    "remote": "job_work_from_home",
}


def job(asks: str = "", salary: int | str | None = None, **columns) -> dict:
    """Build a job row. Each character in ``asks`` is the ID of a required skill."""
    resolved_columns = {
        _COLUMN_ALIASES.get(name, name): value for name, value in columns.items()
    }
    return {
        "asks": asks,
        "salary_year_avg": None if salary is None else Decimal(salary),
        **resolved_columns,
    }


@pytest.fixture
def model(tmp_path):
    """Return a factory that writes jobs with sequential IDs from 0. Skill ``?`` creates an orphaned link."""

    def write_model(*jobs: dict, **tables) -> str:
        rows = [{"job_id": str(index), **row} for index, row in enumerate(jobs)]
        links = [
            {"id": row["job_id"] + skill, "job_id": row["job_id"], "skill_id": skill}
            for row in rows
            for skill in row["asks"]
        ]
        skill_rows = [
            {"skill_id": skill, "skill": skill}
            for skill in {link["skill_id"] for link in links} - {"?"}
        ]
        return write_tables(
            tmp_path, jobs=rows, job_skills=links, skills=skill_rows, **tables
        )

    return write_model


def test_salary_on_iqr_boundary_is_not_an_outlier(spark, model):
    inliers = [job(salary=amount) for amount in (100, 100, 110, 110, 120, 120)]
    source = model(
        job(salary="69.9999"),
        job(salary=70),
        job(salary=150),
        job(salary="150.0001"),
        *inliers,
        job(),
    )
    expected = [
        ("0", None, Decimal("69.9999"), 100, 120, "low"),
        ("3", None, Decimal("150.0001"), 100, 120, "high"),
    ]
    assert_same_rows(pay.salary_outliers(spark, source), expected)


def test_median_is_interpolated_for_even_salary_count(spark, model):
    source = model(
        job("ab", -10), job("ab", 20), job("ab", 25), job("a", 1_000), job("ac")
    )
    expected = [
        ("a", 5, 4, 258.75, 22.5),
        ("b", 3, 3, 35 / 3, 20.0),
        ("c", 1, 0, None, None),
    ]
    assert_same_rows(pay.skill_salaries(spark, source), expected)


def test_remote_premium_uses_all_postings_as_baseline(spark, model):
    source = model(
        job(salary=30, remote=True),
        job(salary=10),
        job(salary=50, role="R", remote=False),
        job(role="R"),
    )
    expected = [
        ("all", None, 30.0, 30.0, 0.0),
        ("role", None, 30.0, 20.0, 10.0),
        ("role", "R", None, 50.0, None),
    ]
    assert_same_rows(pay.remote_salary_premium(spark, source), expected)


def test_duplicate_location_keys_do_not_fan_out_jobs(spark, model):
    locations = [
        {"location_id": "l", "location_string": "Anywhere", "country": country}
        for country in ("B", "A", None)
    ]
    jobs = (
        job(salary=0, location_id="l", time=NEW_YEAR, remote=True),
        job(salary=9, location_id="l"),
        job(),
    )
    source = model(*jobs, locations=locations)
    by_country_df = pay.salary_by_dimension(spark, source).where(
        "dimension = 'country'"
    )
    assert_same_rows(
        by_country_df.select("member", "postings", "avg_year"),
        [("A", 2, 4.5), (None, 1, None)],
    )
    quarterly_df = hiring.postings_by_dimension(spark, source).where(
        "time_level = 'quarter' AND place_level = 'country'"
    )
    expected = [("2024-Q1", "A", 1, 1), (None, "A", 1, 0), (None, None, 1, 0)]
    assert_same_rows(quarterly_df.drop("time_level", "place_level"), expected)


def test_monthly_trend_treats_missing_month_as_zero(spark, model):
    december = datetime(2023, 12, 31)
    march = datetime(2024, 3, 1)
    source = model(
        *[job("a", time=december)] * 2,
        job("a", time=NEW_YEAR),
        job(time=NEW_YEAR),
        job("a", time=march),
    )
    expected = [
        ("a", "2023-12", 2, 1.0, 0, 2),
        ("a", "2024-01", 1, 0.5, 2, -1),
        ("a", "2024-03", 1, 1.0, 0, 1),
    ]
    assert_same_rows(skills.skill_monthly_trend(spark, source), expected)


def test_top_skills_breaks_ties_by_code_point_and_keeps_null_role(spark, model):
    source = model(job("fedcbZ?"), job("f?"), job(), job(), job(role="without links"))
    expected = [
        (None, 1, "f", 2, 0.5),
        *((None, rank, skill, 1, 0.25) for rank, skill in enumerate("Zbcd", 2)),
    ]
    assert_same_rows(skills.top_skills_by_role(spark, source), expected)


def test_lift_includes_single_skill_jobs_and_ignores_orphaned_links(spark, model):
    source = model(job("ab"), job("ab?"), job("a"), job("c"), job("?"))
    assert_same_rows(
        skills.skill_pairs(spark, source), [("a", "b", 2, 2 * 4 / (3 * 2))]
    )
    assert_same_rows(
        skills.skills_per_job(spark, source),
        [("0", 2), ("1", 2), ("2", 1), ("3", 1), ("4", 0)],
    )


def test_rolling_totals_use_7_and_28_day_windows(spark, model):
    rolling_df = hiring.rolling_postings(
        spark, model(job(time=NEW_YEAR), job(time=datetime(2024, 1, 29, 23)), job())
    )
    expected = [
        (None, date(2024, 1, day), int(day in (1, 29)), int(day <= 7 or day == 29), 1)
        for day in range(1, 30)
    ]
    assert_same_rows(rolling_df, expected)


def test_repost_run_ends_when_gap_exceeds_30_days(spark, model):
    timestamps = [
        NEW_YEAR + timedelta(days=days, microseconds=micros)
        for days, micros in ((0, 0), (30, 0), (60, 1))
    ]
    source = model(
        *(
            job(time=ts, company_id="c", job_title="T", location_id="l")
            for ts in timestamps
        )
    )
    assert_same_rows(
        hiring.repost_runs(spark, source), [("0", "c", "T", "l", 2, *timestamps[:2])]
    )


def test_company_profile_counts_multi_skill_job_once(spark, model):
    companies = [
        {"company_id": name, "company_name": name} for name in ("busy", "idle")
    ]
    jobs = [job("cb?", 10, company_id="busy", time=NEW_YEAR, remote=True)]
    jobs.append(job("?", 30, company_id="busy", location_id="l"))
    expected = [
        ("busy", "busy", 2, 1, 1, NEW_YEAR, NEW_YEAR, 20.0, "b"),
        ("idle", "idle", 0, 0, 0, *[None] * 4),
    ]
    assert_same_rows(
        hiring.company_hiring_profile(spark, model(*jobs, companies=companies)),
        expected,
    )


def test_reports_all_salary_rate_and_amount_conflicts(spark, tmp_path):
    amount = Decimal(1)
    valid = [(None, None, None), ("year", amount, amount), ("hour", None, amount)]
    invalid = [
        ("year", None, None),
        (None, None, amount),
        ("hour", amount, None),
        ("month", amount, None),
        ("week", None, amount),
    ]
    columns = ("src_ord", "salary_rate", "salary_year_avg", "salary_hour_avg")
    rows = [
        dict(zip(columns, (index, *row), strict=True))
        for index, row in enumerate([*invalid, *valid])
    ]
    conflicts_df = salary_rate_conflicts(
        spark, write_tables(tmp_path, staging_jobs=rows)
    ).select("src_ord", "problem")
    assert_same_rows(
        conflicts_df,
        enumerate(["no_amount", "no_rate", "other_unit", "other_unit", "other_unit"]),
    )


@pytest.mark.parametrize(
    ("boards", "statuses"),
    [
        ("aaaaaabbbb", {"a": "PASS", "b": "PASS"}),
        ("aaaaabbbcc", {"a": "PASS", "b": "FAIL", "c": "FAIL"}),
        ("", {}),
    ],
)
def test_drift_check_fails_when_share_shifts_over_ten_percentage_points(
    spark, model, boards, statuses
):
    staging_rows = [
        {"src_ord": index, "job_title": str(index), "job_via": board}
        for index, board in enumerate(boards)
    ]
    drift_df = delivery_drift(
        spark, model(job(job_via="a"), job(job_via="b"), staging_jobs=staging_rows)
    )
    expected = statuses or {"a": "FAIL", "b": "FAIL"}
    assert_same_rows(
        drift_df.where("column_name = 'job_via'").select("value", "status"),
        expected.items(),
    )
