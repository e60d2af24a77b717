"""Test the star schema's integer surrogate keys, whose values the SQL cross-checks do not specify."""

from datetime import datetime

import pytest

from jobmart.cross_checks import render_cross_check_queries
from jobmart.errors import IntegrityError
from jobmart.plans import star
from jobmart.sources.warehouse import Warehouse, read_table
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    md5,
    collect_sorted_rows,
    read_warehouse_rows,
    read_table_rows,
    write_tables,
)

SQL = render_cross_check_queries()
STAR_TABLES = [
    star.FACT_TABLE,
    star.BRIDGE_TABLE,
    "dim_company",
    "dim_location",
    "dim_skill",
    "dim_date",
    "dim_job_flags",
]


def test_dimensions_have_unique_members_and_dense_surrogate_keys(spark, source):
    sql_by_builder = {
        star.dim_company: "FROM companies",
        star.dim_skill: "FROM skills",
        star.dim_location: "SELECT location_string, min(country) AS country FROM locations GROUP BY ALL",
    }
    for build_dim, sql in sql_by_builder.items():
        dim_df = build_dim(spark, source)
        key_column, key_type = dim_df.dtypes[0]
        assert_matches_sql(dim_df.drop(key_column), source, sql)
        assert key_type == "int" and sorted(
            row[0] for row in collect_sorted_rows(dim_df)
        ) == list(range(1, dim_df.count() + 1))


def test_keys_do_not_depend_on_row_order_or_partitions(
    spark, sample, configure, tmp_path
):
    expected = collect_sorted_rows(star.dim_company(spark, sample))
    configure({"spark.sql.shuffle.partitions": "3"})
    reversed_source = write_tables(
        tmp_path, companies=read_table_rows(sample, "companies")[::-1]
    )
    assert collect_sorted_rows(star.dim_company(spark, reversed_source)) == expected


def test_fact_foreign_keys_resolve_to_source_values(spark, source, target):
    fact_df = star.fact_job_postings(spark, source, target)
    for name in ("company", "location"):
        fact_df = fact_df.join(
            read_table(spark, target, f"dim_{name}"), f"{name}_key", "left"
        )
    common_columns = [
        "job_id",
        "company_name",
        "location_string",
        "flags_key",
        "salary_year_avg",
        "salary_hour_avg",
    ]
    date_key_expr = "strftime(job_posted_date, '%Y%m%d')::INTEGER AS date_key"
    sql = f"SELECT {', '.join(common_columns)}, {date_key_expr} FROM ({SQL['named_jobs']})"
    assert_matches_sql(fact_df.select(*common_columns, "date_key"), source, sql)


def test_bridge_table_contains_all_valid_links(spark, source, target):
    bridge_df = star.bridge_job_skills(spark, source, target)
    assert_matches_sql(
        bridge_df.drop("skill_key"),
        source,
        f"SELECT job_id, skill FROM ({SQL['valid_links']})",
    )
    assert set(collect_sorted_rows(bridge_df.drop("job_id"))) <= set(
        collect_sorted_rows(star.dim_skill(spark, source).drop("skill_id"))
    )
    assert read_table(spark, target, star.BRIDGE_TABLE).columns == [
        "job_id",
        "skill_key",
    ]


def test_interrupted_rebuild_preserves_previous_star_schema(
    spark, awkward, sample, target, stopped_before_commit
):
    star.build_star_schema(spark, awkward, target)
    before = read_warehouse_rows(spark, target, STAR_TABLES)
    with stopped_before_commit(1):
        star.build_star_schema(spark, sample, target)
    assert read_warehouse_rows(spark, target, STAR_TABLES) == before


def write_small_model(root, names: str, **extra_tables) -> str:
    """Write one job per character in ``names``, with a company, location and skill of the same name."""
    return write_tables(
        root,
        companies=[{"company_id": md5(name), "company_name": name} for name in names],
        locations=[
            {"location_id": md5(name), "location_string": name} for name in names
        ],
        skills=[{"skill_id": md5(name), "skill": name} for name in names],
        jobs=[
            {"job_id": name, "company_id": md5(name), "location_id": md5(name)}
            for name in names
        ],
        job_skills=[
            {"id": name, "job_id": name, "skill_id": md5(name)} for name in names
        ],
        **extra_tables,
    )


def test_foreign_keys_resolve_correctly_after_each_build_step(spark, tmp_path, target):
    staging_rows = [{"src_ord": 1, "company_name": "delivered"}]
    initial, expanded, reduced = (
        write_small_model(tmp_path / ids, ids, staging_jobs=staging_rows)
        for ids in ("mx", "amx", "bx")
    )
    steps = [
        (star.build_star_schema, initial),
        (star.dim_company, expanded),
        (star.dim_location, reduced),
    ]
    steps += [
        (star.dim_skill, reduced),
        (star.extend_dim_company, initial),
        (star.fact_job_postings, expanded),
    ]
    for run_step, source in [*steps, (star.bridge_job_skills, expanded)]:
        run_step(spark, source, target)
        tables = read_warehouse_rows(spark, target, STAR_TABLES[:5])
        companies, skills = (
            {row[0]: row[2] for row in tables[name]}
            for name in ("dim_company", "dim_skill")
        )
        locations = {row[0]: row[1] for row in tables["dim_location"]}
        assert all(
            job_id == companies[company_key] == locations[location_key]
            for job_id, company_key, location_key, *_ in tables[star.FACT_TABLE]
        )
        assert all(
            job_id == skills[skill_key]
            for job_id, skill_key in tables[star.BRIDGE_TABLE]
        )
    assert (
        "delivered" in companies.values()
        and len(tables[star.FACT_TABLE]) == len(tables[star.BRIDGE_TABLE]) == 3
    )


def test_refresh_loads_staged_rows_and_preserves_existing_keys(
    spark, tmp_path, target, stopped_before_commit
):
    posting = {
        "company_name": "a",
        "job_location": "m",
        "job_skills": ["x", "a"],
        "job_work_from_home": True,
    }
    posting |= {"src_ord": 1, "job_posted_date": datetime(2024, 2, 29)}
    source = write_small_model(tmp_path, "mx", staging_jobs=[posting])
    with stopped_before_commit(8):
        star.refresh_star_schema(spark, source, target)
    existing_rows = [
        (name, False, name, name, None, None, 0, [name], *[key] * 4)
        for key, name in enumerate("mx", 1)
    ]
    job_id = md5("||a||2024-02-29 00:00:00")
    values = ("a", "m", None, 20240229, 4, ["a", "x"])
    assert_same_rows(
        star.refresh_star_schema(spark, source, target),
        [*existing_rows, (job_id, True, *values, 3, None, 1, None)],
    )
    assert_same_rows(
        star.refresh_star_schema(spark, source, target),
        [*existing_rows, (job_id, False, *values, 3, 3, 1, 1)],
    )
    assert collect_sorted_rows(read_table(spark, target, "dim_date")) == [
        (20240229, 2024, 2, 1, 4)
    ]


def test_refresh_succeeds_without_existing_model_tables(spark, tmp_path):
    source_warehouse = Warehouse(spark)
    staging_warehouse = Warehouse(
        spark, write_tables(tmp_path, staging_jobs=[{"src_ord": 1}, {"src_ord": 2}])
    )
    source_warehouse.publish({"staging_jobs": staging_warehouse.files("staging_jobs")})
    expected = (
        md5("||||"),
        True,
        None,
        None,
        None,
        None,
        0,
        [],
        None,
        None,
        None,
        None,
    )
    assert_same_rows(
        star.refresh_star_schema(spark, str(source_warehouse.root)), [expected]
    )


@pytest.mark.parametrize("job_ids", [["a", "a"], [None]])
def test_duplicate_or_null_job_id_blocks_publish(spark, tmp_path, target, job_ids):
    with pytest.raises(IntegrityError, match="job_id_primary_key"):
        star.refresh_star_schema(
            spark,
            write_tables(tmp_path, jobs=[{"job_id": key} for key in job_ids]),
            target,
        )
    assert not Warehouse(spark, target).published()


def test_missing_fact_row_blocks_publish(spark, tmp_path, monkeypatch):
    original_posting_facts = star.posting_facts
    monkeypatch.setattr(
        star,
        "posting_facts",
        lambda *tables: original_posting_facts(*tables).where("job_id != 'x'"),
    )
    with pytest.raises(IntegrityError, match="one row per job"):
        star.build_star_schema(spark, write_small_model(tmp_path, "mx"))


def test_extend_dim_company_preserves_existing_keys_and_assigns_new_keys_once(
    spark, source, target, stopped_before_commit
):
    existing_keys = {
        name: key
        for key, _, name in collect_sorted_rows(star.dim_company(spark, source))
    }
    new_names = {
        row["company_name"] for row in read_table_rows(source, "staging_jobs")
    } - {None, *existing_keys}
    with stopped_before_commit(2):
        star.extend_dim_company(spark, source, target)

    extended_rows = collect_sorted_rows(star.extend_dim_company(spark, source, target))
    assert {
        name: (key, previous_key)
        for name, key, previous_key, is_new in extended_rows
        if not is_new
    } == {name: (key, key) for name, key in existing_keys.items()}
    assert {
        name: previous_key for name, _, previous_key, is_new in extended_rows if is_new
    } == dict.fromkeys(new_names)
    assert sorted(row[1] for row in extended_rows) == list(
        range(1, len(existing_keys) + len(new_names) + 1)
    )
    rerun_rows = collect_sorted_rows(star.extend_dim_company(spark, source, target))
    assert rerun_rows == [(name, key, key, False) for name, key, *_ in extended_rows]
