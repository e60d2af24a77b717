"""Tests for the machine learning jobs, evaluated on held-out postings."""

from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from jobmart.learning.roles import label_delivery, role_from_title
from jobmart.learning.salaries import estimate_delivery, salary_estimates
from jobmart.learning.segments import skill_profile_segments
from jobmart.learning.suggestions import hold_out_one_skill, suggest_missing_skills
from jobmart.learning.titles import unify_job_titles
from jobmart.operators.recommend import Recommender
from jobmart.sources.warehouse import read_table
from tests.brute_force import collect_skill_sets
from tests.support import (
    assert_same_rows,
    md5,
    collect_sorted_rows,
    get_sample_folder,
    read_table_rows,
    write_tables,
)


def merge_with_jobs(result, source: str) -> pd.DataFrame:
    """A result that must have one row per job, with the job's columns."""
    jobs = pd.read_parquet(f"{source}/jobs.parquet")
    result_pdf = result.toArrow().to_pandas()
    assert sorted(result_pdf.job_id) == sorted(jobs.job_id)
    return result_pdf.merge(jobs, on="job_id")


def expected_splits(jobs: pd.DataFrame, is_labelled: pd.Series) -> list[str]:
    is_held_out = [job_id[0] in "0123" for job_id in jobs.job_id]
    return np.where(
        is_labelled, np.where(is_held_out, "test", "train"), "unlabelled"
    ).tolist()


def test_predicted_role_is_a_training_label_and_depends_only_on_title(spark, source):
    jobs = merge_with_jobs(role_from_title(spark, source), source)
    assert jobs.subset.tolist() == expected_splits(jobs, jobs.job_title_short.notna())
    assert set(jobs.predicted_role) <= set(jobs.job_title_short[jobs.subset == "train"])
    assert (
        jobs.groupby(jobs.job_title.fillna("").str.lower()).predicted_role.nunique()
        == 1
    ).all()


def test_role_model_beats_majority_baseline_and_saved_model_labels_batch(
    spark, sample, target
):
    jobs = merge_with_jobs(role_from_title(spark, sample, target), sample)
    majority_role = jobs.job_title_short[jobs.subset == "train"].mode()[0]
    staged = pd.read_parquet(f"{sample}/staging_jobs.parquet").merge(
        label_delivery(spark, sample, target).toPandas()
    )
    for eval_set in (
        jobs[jobs.subset == "test"],
        staged[staged.job_title_short.notna()],
    ):
        labels = eval_set.job_title_short
        assert (labels != eval_set.predicted_role).sum() <= 0.3 * (
            labels != majority_role
        ).sum()


def test_salary_estimates_are_positive_and_finite_for_every_job(spark, source):
    jobs = merge_with_jobs(salary_estimates(spark, source), source)
    assert jobs.subset.tolist() == expected_splits(
        jobs, jobs.salary_year_avg.astype(float) > 0
    )
    assert (np.isfinite(jobs.estimated_salary) & (jobs.estimated_salary > 0)).all()


def test_salary_model_beats_median_baseline_and_saved_model_scores_batch(
    spark, sample, target
):
    jobs = merge_with_jobs(salary_estimates(spark, sample, target), sample)
    salary = jobs.salary_year_avg.astype(float)
    is_test = jobs.subset == "test"
    baseline_mae = (
        (salary - salary[jobs.subset == "train"].median())[is_test].abs().mean()
    )
    assert (salary - jobs.estimated_salary)[is_test].abs().mean() <= 0.85 * baseline_mae
    assert (
        estimate_delivery(spark, sample, target)
        .toPandas()
        .estimated_salary.between(1e4, 1e6)
        .all()
    )


@pytest.mark.parametrize("learn", [role_from_title, salary_estimates])
def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path, learn):
    source = get_sample_folder("sf0.001")
    label_column, wrong_label = (
        ("job_title_short", "Other")
        if learn is role_from_title
        else ("salary_year_avg", Decimal(7))
    )
    jobs = [
        job | {label_column: wrong_label} if job["job_id"][0] in "0123" else job
        for job in read_table_rows(source, "jobs")
    ]
    altered_source = write_tables(
        tmp_path, jobs=jobs, job_skills=read_table_rows(source, "job_skills")
    )
    assert_same_rows(
        learn(spark, altered_source).drop("subset"),
        collect_sorted_rows(learn(spark, source).drop("subset")),
    )


def test_models_train_on_a_single_minimal_example(spark, tmp_path):
    jobs = [
        {"job_id": "f", "job_title_short": "", "salary_year_avg": Decimal(5)},
        {"job_id": "0", "job_title": "New"},
    ]
    source = write_tables(
        tmp_path, jobs=jobs, job_skills=[{"id": "1", "job_id": "0", "skill_id": "s"}]
    )
    assert collect_sorted_rows(role_from_title(spark, source)) == [
        ("0", "unlabelled", ""),
        ("f", "train", ""),
    ]
    assert_same_rows(
        salary_estimates(spark, source), [("0", "unlabelled", 5.0), ("f", "train", 5.0)]
    )
    assert collect_sorted_rows(skill_profile_segments(spark, source)) == [("0", 1, 0)]


def test_segments_cover_jobs_with_skills_and_explain_skill_variance(spark, source):
    job_ids = {job["job_id"] for job in read_table_rows(source, "jobs")}
    skill_sets = {
        job: skills
        for job, skills in collect_skill_sets(
            read_table_rows(source, "job_skills")
        ).items()
        if job in job_ids
    }
    actual = collect_sorted_rows(skill_profile_segments(spark, source))
    assert [(job, count) for job, count, _ in actual] == sorted(
        (job, len(skills)) for job, skills in skill_sets.items()
    )
    distinct_sets = set(map(frozenset, skill_sets.values()))
    assert len(
        {(frozenset(skill_sets[job]), segment) for job, _, segment in actual}
    ) == len(distinct_sets)
    if actual:
        features = pd.DataFrame(
            [dict.fromkeys(skill_sets[job], 1.0) for job, *_ in actual]
        ).fillna(0)
        segments = np.array([segment for *_, segment in actual])
        within_cluster_sse = (
            ((features - features.groupby(segments).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )
        assert set(segments) == set(range(8))
        assert (
            within_cluster_sse
            <= 0.93 * ((features - features.mean()) ** 2).to_numpy().sum()
        )


def test_suggestions_are_valid_and_beat_popularity_baseline(spark, source):
    skills_by_job = defaultdict(list)
    for link in sorted(
        read_table_rows(source, "job_skills"), key=lambda link: link["id"]
    ):
        skills_by_job[link["job_id"]].append(link["skill_id"])
    held_out = {
        job: skills.pop(0) for job, skills in skills_by_job.items() if len(skills) >= 3
    }
    train_counts = Counter(
        skill for skills in skills_by_job.values() for skill in skills
    )
    popular_skills = sorted(
        train_counts, key=lambda skill: (-train_counts[skill], skill)
    )

    suggested = defaultdict(dict)
    for job, rank, skill in collect_sorted_rows(suggest_missing_skills(spark, source)):
        suggested[job][skill] = rank
    assert suggested.keys() == held_out.keys()
    for job, ranks in suggested.items():
        assert (
            list(ranks.values()) == [1, 2, 3, 4, 5]
            and ranks.keys() <= train_counts.keys() - skills_by_job[job]
        )
    if len(held_out) >= 1_000:
        baseline_hits = sum(
            held_out[job]
            in [skill for skill in popular_skills if skill not in skills_by_job[job]][
                :5
            ]
            for job in held_out
        )
        assert (
            sum(held_out[job] in suggested[job] for job in held_out)
            >= 1.05 * baseline_hits
        )


@pytest.mark.parametrize("count", [5, 100])
def test_suggestions_match_when_vocabulary_is_too_large_to_broadcast(
    spark, awkward, as_if_large, count
):
    baskets = hold_out_one_skill(read_table(spark, awkward, "job_skills")).selectExpr(
        "job_id", "items", "1 AS weight"
    )
    recommender = Recommender.learn(baskets)
    join_suggestions = recommender.suggest(baskets, "job_id", count, max_matrix_items=3)
    assert collect_sorted_rows(join_suggestions) == collect_sorted_rows(
        recommender.suggest(baskets, "job_id", count)
    )


def test_unify_titles_strips_noise_expands_abbreviations_and_translates(
    spark, tmp_path
):
    common_title_roles = {
        "Data Engineer": "Engineer",
        "Engineer": "Engineer",
        "Metrics Associate": "Analyst",
        "Ingénieur de données": "Senior Data Engineer",
    }
    expected = {
        "Sr. DATA  Eng. - Payments #123": ("Data Engineer", "Senior"),
        "Remote | Junior data engineer (m/f/d) 🚀": ("Data Engineer", "Junior"),
        "urgent " * 2_000 + "Engineer": ("Engineer", None),
        "Associate Metrics Associate": ("Metrics Associate", "Associate"),
        "Lead Ingénieur de données, Risk": ("Data Engineer", "Lead"),
        "Senior Beekeeper - Rooftops": ("Beekeeper", "Senior"),
        "#42": (None, None),
        None: (None, None),
    }
    jobs = [
        {
            "job_id": md5(str(i)),
            "job_title": title,
            "job_title_short": common_title_roles.get(title),
        }
        for i, title in enumerate([*common_title_roles] * 3 + [*expected])
    ]
    actual = collect_sorted_rows(
        unify_job_titles(spark, write_tables(tmp_path, jobs=jobs))
    )
    unified = {
        title: (occupation, seniority) for _, title, occupation, seniority in actual
    }
    assert {title: unified[title] for title in expected} == expected


@pytest.mark.parametrize("times", [1, 100])
def test_unify_titles_keeps_long_occupations_and_merges_variants_at_any_scale(
    spark, tmp_path, times
):
    long_title = "Machine Learning Platform Site Reliability Engineer"
    titles = (
        ["Data Engineer"] * 20
        + ["Engineer"] * 5
        + [long_title] * 2
        + ["Urgent Data Engineer", "Beekeeper"]
    )
    jobs = [
        {"job_id": str(i), "job_title": title} for i, title in enumerate(titles * times)
    ]
    actual = (
        unify_job_titles(spark, write_tables(tmp_path, jobs=jobs))
        .select("job_title", "unified_title")
        .distinct()
    )
    assert dict(actual.collect()) == {
        title: title.removeprefix("Urgent ") for title in titles
    }


def test_rare_skill_affects_salary_estimate_despite_many_frequent_terms(
    spark, tmp_path
):
    job_ids = [f"f{i}" for i in range(6_000)]
    jobs = [
        {"job_id": job, "salary_year_avg": Decimal(200 if i < 60 else 100)}
        for i, job in enumerate(job_ids)
    ]
    skill_pairs = [(job, "rare") for job in job_ids[:60]]
    skill_pairs += [
        (job, f"common {(i * 14 + offset) % 1_200}")
        for i, job in enumerate(job_ids)
        for offset in range(14)
    ]
    job_skills = [
        {"id": job + skill, "job_id": job, "skill_id": skill}
        for job, skill in skill_pairs
    ]
    estimates = salary_estimates(
        spark, write_tables(tmp_path, jobs=jobs, job_skills=job_skills)
    )
    assert collect_sorted_rows(
        estimates.where("estimated_salary > 150").select("job_id")
    ) == sorted(zip(job_ids[:60]))


def test_unified_titles_have_low_cardinality_but_are_more_granular_than_roles(
    spark, sample
):
    jobs = merge_with_jobs(unify_job_titles(spark, sample).drop("job_title"), sample)
    assert (
        jobs.job_title_short.nunique()
        < jobs.unified_title.nunique()
        < jobs.job_title.nunique() / 20
    )
    role = jobs.job_title_short.str.removeprefix("Senior ")
    assert pd.crosstab(jobs.unified_title, role).max(axis=1).sum() > 0.85 * role.count()


def test_unify_titles_returns_one_row_per_job(spark, source):
    merge_with_jobs(unify_job_titles(spark, source), source)
