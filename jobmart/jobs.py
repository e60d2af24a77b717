"""Registry of the jobs that can be run from the command line, keyed by name."""

from jobmart.analytics import hiring, lookalikes, pay, sketches, skills, spellings
from jobmart.learning import roles, salaries, segments, suggestions, titles
from jobmart.plans import (
    archive,
    audits,
    cells,
    database,
    delivery_audits,
    exports,
    full_run,
    ingest,
    loads,
    lookups,
    marts,
    normalize,
    repair,
    star,
    suites,
    upkeep,
)
from jobmart.streaming import chain, live_figures, loading

_JOBS = (
    full_run.load_and_test,
    full_run.normalize_csv_folder,
    ingest.ingest_csv,
    ingest.ingest_csv_strict,
    ingest.ingest_staging_strict,
    ingest.ingest_open_schema,
    ingest.read_csv_files,
    ingest.quarantine_postings,
    cells.normalize_semi_structured,
    cells.parse_skill_lists,
    cells.parse_skill_groups,
    cells.parse_flags,
    cells.profile_raw_columns,
    normalize.normalize_3nf,
    normalize.normalize_keep_copies,
    normalize.stg_jobs,
    normalize.model_companies,
    normalize.model_locations,
    normalize.model_skills,
    normalize.model_jobs,
    normalize.model_job_skills,
    marts.publish_marts,
    marts.reload_under_marts,
    marts.location_country_pairs,
    marts.jobs_hashed_fk,
    marts.reconcile_flows,
    loads.load_3nf_if_absent,
    loads.upsert_jobs,
    loads.sync_job_skills,
    loads.append_jobs_by_month,
    database.database_bulk_load,
    database.database_normalize,
    database.database_checks,
    exports.sorted_postings_export,
    exports.export_job_documents,
    upkeep.list_tables,
    archive.archive_old_jobs,
    lookups.lookup_dimension_keys,
    lookups.lookup_skill_keys,
    lookups.latest_posting_per_company,
    suites.run_checks,
    suites.suite_model_keys,
    suites.suite_post_load,
    suites.suite_basic,
    suites.suite_integrity,
    suites.table_counts,
    audits.preview_tables,
    audits.check_primary_keys,
    audits.repeated_keys,
    audits.orphan_keys,
    audits.verify_job_keys,
    repair.repair_model,
    repair.rekey_jobs,
    delivery_audits.dropped_postings_audit,
    delivery_audits.location_country_conflicts,
    delivery_audits.skill_group_mismatches,
    delivery_audits.salary_rate_conflicts,
    delivery_audits.delivery_drift,
    star.build_star_schema,
    star.refresh_star_schema,
    star.dim_company,
    star.dim_location,
    star.dim_skill,
    star.dim_date,
    star.dim_job_flags,
    star.fact_job_postings,
    star.bridge_job_skills,
    star.extend_dim_company,
    pay.salary_by_dimension,
    pay.remote_salary_premium,
    pay.skill_salaries,
    pay.salary_outliers,
    hiring.postings_by_dimension,
    hiring.rolling_postings,
    hiring.company_hiring_profile,
    hiring.repost_runs,
    skills.top_skills,
    skills.skill_category_counts,
    skills.skills_per_job,
    skills.top_skills_by_role,
    skills.skill_monthly_trend,
    skills.skill_pairs,
    skills.frequent_skill_sets,
    skills.search_jobs_by_skills,
    sketches.approx_distinct_counts,
    sketches.approx_salary_quantiles,
    sketches.approx_frequent_values,
    spellings.unify_skill_spellings,
    spellings.company_name_groups,
    lookalikes.similar_postings,
    lookalikes.near_duplicate_groups,
    loading.stream_ingest_staging,
    loading.stream_load_3nf,
    chain.stream_files_to_model,
    live_figures.stream_daily_postings,
    live_figures.stream_skill_demand,
    live_figures.stream_quality_monitor,
    roles.role_from_title,
    roles.label_delivery,
    salaries.salary_estimates,
    salaries.estimate_delivery,
    segments.skill_profile_segments,
    suggestions.suggest_missing_skills,
    titles.unify_job_titles,
)

JOBS = {job.__name__: job for job in _JOBS}

# These jobs return validation errors, so a non-empty result means the delivery was rejected.
STRICT_JOBS = (ingest.ingest_csv_strict, ingest.ingest_staging_strict)
