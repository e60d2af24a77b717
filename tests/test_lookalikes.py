"""Tests for similarity search and grouping, checked against brute-force pairwise comparison."""

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest
import regex
from pyspark.sql.functions import col

from jobmart.analytics.lookalikes import (
    find_lsh_candidates,
    near_duplicate_groups,
    similar_postings,
)
from jobmart.analytics.spellings import company_name_groups
from jobmart.operators.similar_sets import (
    NUM_BANDS,
    HUB_KEY_COLUMNS,
    is_within_cost_budget,
    generate_hubs,
)
from tests.brute_force import are_similar, find_connected_groups, collect_skill_sets
from tests.support import (
    assert_same_rows,
    md5,
    collect_sorted_rows,
    read_table_rows,
    write_tables,
)


def make_set_families(rng: random.Random) -> list[set[int]]:
    """Generate families of sets above and below the similarity threshold, at each size where the index switches strategy."""
    sets = []
    for size in (1, 4, 5, 8, 9, 10, 12, 13, 14, 15, 16, 20, 33, 52, 64, 65, 80):
        base = rng.sample(range(150), size)
        for _ in range(14):
            n_dropped, n_added = (
                rng.randint(0, size // 4 + 1) * rng.randint(0, 1) for _ in range(2)
            )
            sets.append(
                {*base[min(n_dropped, size - 1) :], *rng.sample(range(150), n_added)}
            )
            rng.shuffle(base)
    return sets


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write jobs limited to one title, two companies and six months, so that near duplicates form transitive chains."""
    rng = random.Random(3)
    jobs, job_skills = [], []
    for i, skills in enumerate(make_set_families(rng) * 2):
        posted_at = datetime(2024, 1, 1) + timedelta(
            days=10 * rng.randrange(18), microseconds=rng.randrange(2)
        )
        company_id = "a" if rng.random() < 0.9 else "b"
        jobs.append(
            {
                "job_id": md5(str(i)),
                "company_id": company_id,
                "job_title": "T",
                "job_posted_date": posted_at,
            }
        )
        job_skills += [
            {"id": f"{i}/{skill}", "job_id": md5(str(i)), "skill_id": str(skill)}
            for skill in skills
        ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), jobs=jobs, job_skills=job_skills
    )


@pytest.mark.parametrize("crowded_from", [2, 5, 1_000])
def test_hub_join_returns_exactly_the_similar_pairs(spark, monkeypatch, crowded_from):
    monkeypatch.setattr(
        "jobmart.operators.similar_sets._CROWDED_SIGNATURE_SETS", crowded_from
    )
    sets = make_set_families(random.Random(1))
    df = spark.createDataFrame(
        list(enumerate(map(sorted, sets))), "id int, items array<bigint>"
    )
    hubs = generate_hubs(df, "id", keep=[])
    other_hubs = hubs.select(
        *HUB_KEY_COLUMNS, col("id").alias("other"), col("cost").alias("other_cost")
    )
    pairs = hubs.join(other_hubs, list(HUB_KEY_COLUMNS)).where(
        is_within_cost_budget("other_cost") & (col("id") < col("other"))
    )
    expected = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if are_similar(sets[a], sets[b])
    ]
    assert_same_rows(pairs.select("id", "other").distinct(), expected)


def assert_all_matches_found(spark, source: str) -> None:
    skill_sets = collect_skill_sets(read_table_rows(source, "job_skills"))
    company_by_job = {
        job["job_id"]: job["company_id"] for job in read_table_rows(source, "jobs")
    }
    eligible_jobs = {
        job
        for job in company_by_job
        if company_by_job[job] is not None and len(skill_sets.get(job, ())) >= 5
    }

    def is_match(a: str, b: str) -> bool:
        return company_by_job[a] != company_by_job[b] and are_similar(
            skill_sets[a], skill_sets[b]
        )

    actual = collect_sorted_rows(similar_postings(spark, source))
    assert [job for job, *_ in actual] == sorted(
        a for a in eligible_jobs if any(is_match(a, b) for b in eligible_jobs)
    )
    for job, matched_job, similarity in actual:
        assert matched_job in eligible_jobs and is_match(job, matched_job)
        assert similarity == len(skill_sets[job] & skill_sets[matched_job]) / len(
            skill_sets[job] | skill_sets[matched_job]
        )


def assert_duplicates_grouped(spark, source: str) -> None:
    skill_sets = defaultdict(
        set, collect_skill_sets(read_table_rows(source, "job_skills"))
    )
    jobs_by_blocking_key = defaultdict(list)
    for job in read_table_rows(source, "jobs"):
        is_comparable = None not in (
            job["company_id"],
            job["job_title"],
            job["job_posted_date"],
        )
        jobs_by_blocking_key[
            (
                (job["company_id"], job["job_title"].lower())
                if is_comparable
                else job["job_id"]
            )
        ].append(job)

    def is_near_duplicate(a: dict, b: dict) -> bool:
        within_window = abs(a["job_posted_date"] - b["job_posted_date"]) <= timedelta(
            days=30
        )
        return within_window and are_similar(
            skill_sets[a["job_id"]], skill_sets[b["job_id"]]
        )

    expected = []
    for group in (
        group
        for jobs in jobs_by_blocking_key.values()
        for group in find_connected_groups(jobs, is_near_duplicate)
    ):
        original = min(group, key=lambda job: (job["job_posted_date"], job["job_id"]))
        expected += [(job["job_id"], original["job_id"], len(group)) for job in group]
    assert_same_rows(near_duplicate_groups(spark, source), expected)


def assert_names_grouped(spark, source: str) -> None:
    def normalize_name(name: str) -> str:
        tokens = regex.findall(r"[\p{L}\p{N}]+", name.lower())
        return "".join(
            tokens[:-1]
            if tokens[1:] and tokens[-1] in ("inc", "ltd", "llc")
            else tokens
        )

    def is_fuzzy_match(left: tuple, right: tuple) -> bool:
        a, b = sorted([left[0], right[0]], key=len)
        if len(a) < 8 or len(b) - len(a) > 1:
            return a == b != ""
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
        return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    companies = [
        (normalize_name(row["company_name"]), *row.values())
        for row in read_table_rows(source, "companies")
    ]
    expected = [
        (company_id, name, min(member[2] for member in group), len(group))
        for group in find_connected_groups(companies, is_fuzzy_match)
        for _, company_id, name in group
    ]
    assert_same_rows(company_name_groups(spark, source), expected)


def test_similar_postings(spark, source):
    assert_all_matches_found(spark, source)


def test_similar_postings_with_long_skill_lists(spark, crowded):
    assert_all_matches_found(spark, crowded)


def test_lsh_candidate_count_grows_linearly_for_varied_long_lists(spark):
    """The skill vocabulary is so small that every LSH band has many collisions."""
    rng = random.Random(2)
    company_schema = (
        "least_company long, of_least long, greatest_company long, of_greatest long"
    )
    rows = [(sorted(rng.sample(range(28), 20)), *[i] * 4) for i in range(4_000)]
    small_count, large_count = (
        find_lsh_candidates(
            spark.createDataFrame(rows[:size], f"items array<long>, {company_schema}")
        ).count()
        for size in (1_000, 4_000)
    )
    assert large_count <= 5 * small_count and large_count <= NUM_BANDS * len(rows)


def test_near_duplicate_groups(spark, source):
    assert_duplicates_grouped(spark, source)


def test_near_duplicate_groups_with_skewed_blocking_key(spark, crowded):
    assert_duplicates_grouped(spark, crowded)


def test_near_duplicate_groups_avoids_pairwise_comparison_of_long_lists(
    spark, tmp_path
):
    """Comparing thousands of distinct near duplicates under every shared signature would take billions of steps."""
    jobs, job_skills = [], []
    for i in range(6_000):
        job = f"{i:04d}"
        jobs.append(
            {
                "job_id": job,
                "company_id": "a",
                "job_title": "T",
                "job_posted_date": datetime(2024, 1, 1),
            }
        )
        skills = {*map(str, range(30)), f"own {i}"} - {str(i % 30)}
        job_skills += [
            {"id": f"{job}/{skill}", "job_id": job, "skill_id": skill}
            for skill in skills
        ]
    groups = near_duplicate_groups(
        spark, write_tables(tmp_path, jobs=jobs, job_skills=job_skills)
    )
    assert_same_rows(groups, [(job["job_id"], "0000", len(jobs)) for job in jobs])


def test_company_name_groups(spark, source):
    assert_names_grouped(spark, source)


def test_company_names_match_at_edit_distance_one_but_not_two(spark, tmp_path):
    rng = random.Random(5)
    # Generate names from a three-letter alphabet so that near misses such as transpositions are common.
    names = {
        "abab" + "".join(rng.choices("ab\U00010428", k=rng.randint(3, 7)))
        for _ in range(250)
    }
    names |= {"x" * length for length in range(6, 60)} | {
        "Ltd",
        "ltd.",
        "Ltd Inc",
        "Zinc",
        "Z Inc",
        "Z",
        "-",
        "&",
    }
    companies = [{"company_id": md5(name), "company_name": name} for name in names]
    assert_names_grouped(spark, write_tables(tmp_path, companies=companies))
