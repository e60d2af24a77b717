"""Tests for the physical plan properties that determine whether a job scales to large tables."""

import re

import pytest

from jobmart.jobs import JOBS
from jobmart.operators.combine import find_new_rows
from jobmart.plans import model
from jobmart.plans.ingest import posting_cells, type_postings
from jobmart.sources.warehouse import Warehouse, read_table

# Jobs that materialize no intermediate results, so the final query plan covers all of their work.
SINGLE_PLAN_JOBS = [
    "approx_salary_quantiles",
    "company_hiring_profile",
    "dropped_postings_audit",
    "latest_posting_per_company",
    "location_country_conflicts",
    "lookup_dimension_keys",
    "lookup_skill_keys",
    "orphan_keys",
    "postings_by_dimension",
    "profile_raw_columns",
    "repeated_keys",
    "repost_runs",
    "salary_by_dimension",
    "skill_category_counts",
    "skill_monthly_trend",
    "skills_per_job",
    "top_skills_by_role",
    "verify_job_keys",
]


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def postings(spark, sample):
    return model.clean_postings(read_table(spark, sample, "staging_jobs"))


@pytest.mark.parametrize("name", SINGLE_PLAN_JOBS)
def test_large_tables_avoid_broadcast_cross_join_and_single_partition(
    spark, sample, as_if_large, plan_of, name
):
    plan = plan_of(JOBS[name](spark, sample))
    assert not re.search(
        "Broadcast|CartesianProduct|SinglePartition|BatchEvalPython", plan
    )


@pytest.mark.parametrize("build", [model.jobs_of, model.job_skills_of])
def test_large_model_tables_use_one_shuffle_with_map_side_deduplication(
    postings, plan_of, build
):
    plan = plan_of(build(postings))
    assert plan.count("Exchange") == 1 and "Join" not in plan and "Python" not in plan
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_dimension_scan_prunes_unused_columns(postings, plan_of):
    read_schema = re.search(
        r"ReadSchema: struct<(.*)>", plan_of(model.companies_of(postings))
    )[1]
    assert re.findall(r"(\w+):", read_schema) == [
        "src_ord",
        "job_title",
        "job_posted_date",
        "company_name",
    ]


def test_type_casting_uses_no_shuffle_and_one_arrow_udf_pass(spark, sample, plan_of):
    plan = plan_of(
        type_postings(
            posting_cells(read_table(spark, sample, "raw_postings"), "src_ord")
        )
    )
    assert (
        "Exchange" not in plan
        and plan.count("EvalPython") == plan.count("ArrowEvalPython") == 1
    )


def test_only_joins_with_hot_keys_are_salted(spark, sample, as_if_large, plan_of):
    job_skills, jobs, skills = (
        read_table(spark, sample, name) for name in ("job_skills", "jobs", "skills")
    )
    assert "_salt" in plan_of(model.join_skills(job_skills, skills))
    assert "_salt" not in plan_of(model.join_jobs(job_skills, jobs))


def test_denormalize_samples_each_large_table_once(
    spark, sample, as_if_large, monkeypatch
):
    sampled_files = []
    dataframe_cls = type(spark.range(0))

    def spy_sample(df, *args, original_sample=dataframe_cls.sample, **kwargs):
        sampled_files.append([path.rpartition("/")[2] for path in df.inputFiles()])
        return original_sample(df, *args, **kwargs)

    monkeypatch.setattr(dataframe_cls, "sample", spy_sample)
    model.denormalize(Warehouse(spark, sample).read)
    assert sampled_files == [["jobs.parquet"], ["job_skills.parquet"]]


def test_small_batch_does_not_shuffle_existing_table(
    spark, sample, awkward, configure, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    incoming, existing = (
        read_table(spark, folder, "job_skills") for folder in (awkward, sample)
    )
    assert re.search(
        "BroadcastHashJoin.*LeftSemi", plan_of(find_new_rows(incoming, existing, "id"))
    )
