"""Tests for the command-line interface and its exit codes."""

import json

import pytest

from jobmart.cli import main
from jobmart.jobs import JOBS
from jobmart.sources.warehouse import read_table
from tests.support import write_csv

pytestmark = pytest.mark.usefixtures("spark")

POSTING = {
    "job_title": "Engineer",
    "company_name": "Acme",
    "job_posted_date": "2024-01-02",
    "job_skills": "['sql']",
}


@pytest.mark.parametrize("name", JOBS)
def test_every_job_has_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert name in capsys.readouterr().out


def test_valid_csv_loads_and_feeds_downstream_jobs(spark, tmp_path, target, capsys):
    path = write_csv(tmp_path / "clean.csv", [POSTING], list(POSTING))
    assert main(["load_and_test", "--csv-path", path, "--target", target]) == 0
    assert (
        main(
            ["build_star_schema", "--source", target, "--target", target, "--show", "0"]
        )
        == 0
    )
    assert read_table(spark, target, "fact_job_postings").count() == 1

    output = str(tmp_path / "found")
    assert (
        main(
            [
                "search_jobs_by_skills",
                "--source",
                target,
                "--wanted",
                "SQL",
                "--output",
                output,
            ]
        )
        == 0
    )
    assert (
        spark.read.parquet(output).first().company_name == "Acme"
        and "Acme" in capsys.readouterr().out
    )


@pytest.mark.parametrize(("date", "code"), [("2024-01-02", 0), ("yesterday", 2)])
def test_rejected_input_exits_with_code_2(tmp_path, date, code):
    path = write_csv(
        tmp_path / "dated.csv", [POSTING | {"job_posted_date": date}], list(POSTING)
    )
    assert main(["ingest_csv_strict", "--csv-path", path]) == code


def test_missing_input_exits_with_code_1(tmp_path, target, caplog):
    assert (
        main(
            [
                "ingest_csv",
                "--csv-path",
                str(tmp_path / "absent.csv"),
                "--target",
                target,
            ]
        )
        == 1
    )
    assert "absent.csv" in caplog.text and not list(tmp_path.iterdir())
