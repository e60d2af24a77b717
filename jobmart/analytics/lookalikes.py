"""Similar and near-duplicate postings, whose skill sets have a Jaccard similarity of at least 0.8."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    max_by,
    min_by,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from jobmart.analytics.hiring import MAX_REPOST_GAP
from jobmart.functions.periods import interval, time_slot
from jobmart.operators.components import connected_components
from jobmart.operators.intermediate import materialize
from jobmart.operators.itemsets import collect_item_sets
from jobmart.operators.joins import (
    join_dimension,
    filter_duplicate_keys,
    with_group_aggregates,
)
from jobmart.operators.similar_sets import (
    HUB_KEY_COLUMNS,
    is_within_cost_budget,
    generate_hubs,
    jaccard_similarity,
    generate_minhash_bands,
    generate_short_set_hubs,
)
from jobmart.sources.warehouse import read_tables

# Smaller skill sets match by chance too often to be meaningful across companies.
MIN_COMPARABLE_SKILLS = 5
MIN_SIMILARITY = 0.8

# Each group of postings has two representatives, from its minimum and maximum company. If the group contains any
# posting from outside a given company, at least one of the two representatives is also from outside it.
_GROUP_BOUND_COLUMNS = ("least_company", "of_least", "greatest_company", "of_greatest")


def similar_postings(spark: SparkSession, source: str) -> DataFrame:
    """For each posting, find one at another company with a similar skill set.

    There are no false positives, and the cost is linear in the number of postings. A match can be missed only when
    one of the two sets has 15 or more skills.
    """
    jobs, job_skills = read_tables(spark, source, "jobs", "job_skills")
    company_jobs = jobs.where("company_id IS NOT NULL").select(
        "job_id", xxhash64("company_id").alias("company")
    )
    comparable_jobs = company_jobs.join(
        _build_hashed_skill_sets(job_skills), "job_id"
    ).where(size("items") >= MIN_COMPARABLE_SKILLS)
    # Numeric surrogate ids allow hash aggregation instead of sort aggregation. Materializing keeps them stable.
    postings = materialize(
        comparable_jobs.withColumn("posting", monotonically_increasing_id())
    )

    skill_sets = materialize(
        postings.groupBy("items").agg(
            *_group_bound_aggregates("company", "posting", "company", "posting")
        )
    )
    hub_matches = _find_partners_via_hubs(
        generate_short_set_hubs(skill_sets, _GROUP_BOUND_COLUMNS)
    )
    lsh_matches = _verify_candidates(
        materialize(find_lsh_candidates(skill_sets)), postings
    )
    set_matches = (
        hub_matches.unionByName(lsh_matches)
        .groupBy("of_least")
        .agg(F.min("partner").alias("found"))
    )

    match_lookup = materialize(skill_sets.join(set_matches, "of_least", "left"))
    match_id = coalesce(_pick_other_company_posting("company"), "found").alias(
        "partner"
    )
    matched = (
        join_dimension(postings, match_lookup, "items", spread_by="posting")
        .select("job_id", "items", match_id)
        .dropna()
    )
    match_details = postings.selectExpr(
        "posting AS partner", "job_id AS similar_job_id", "items AS their_items"
    )
    return join_dimension(
        materialize(matched), match_details, "partner", "inner", spread_by="job_id"
    ).select(
        "job_id",
        "similar_job_id",
        jaccard_similarity("items", "their_items").alias("similarity"),
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate postings of the same vacancy and identify the earliest posting in each group.

    Two postings are linked if they have the same company, the same title (case-insensitive), similar skill
    sets, and timestamps at most 30 days apart. Each group is a connected component of the resulting graph.
    """
    jobs, job_skills = read_tables(spark, source, "jobs", "job_skills")
    keyed_jobs = jobs.where(
        "company_id IS NOT NULL AND job_title IS NOT NULL AND job_posted_date IS NOT NULL"
    ).selectExpr(
        "job_id",
        "unhex(md5(md5(company_id) || lower(job_title))) AS vacancy",
        "job_posted_date AS time",
    )
    repost_candidates = filter_duplicate_keys(keyed_jobs, ["vacancy"], "job_id")
    postings = materialize(
        repost_candidates.join(_build_hashed_skill_sets(job_skills), "job_id")
    )

    # Periods overlap by one slot, so any two postings within the maximum gap share a period.
    slot = time_slot("time", MAX_REPOST_GAP)
    periods = sequence(floor(slot / 2), ceil(slot / 2))
    hubs = generate_hubs(
        postings, "job_id", keep=["time"], within=["vacancy"], periods=periods
    )
    edges = _build_time_window_edges(
        materialize(filter_duplicate_keys(hubs, HUB_KEY_COLUMNS, "job_id"))
    )
    components = connected_components(edges).withColumnRenamed("node", "job_id")

    members = materialize(components.join(postings.select("job_id", "time"), "job_id"))
    earliest_job_id = min_by("job_id", struct("time", "job_id")).alias("earliest")
    grouped = with_group_aggregates(
        members, "component", "job_id", earliest_job_id, count("*").alias("size")
    )
    return jobs.join(grouped, "job_id", "left").selectExpr(
        "job_id",
        "ifnull(earliest, job_id) AS original_job_id",
        "ifnull(size, 1) AS group_size",
    )


def find_lsh_candidates(skill_sets: DataFrame) -> DataFrame:
    """Return a candidate ``partner`` per LSH band for each large single-company skill set, keyed by ``of_least``.

    Companies and postings are ranked differently in each band, so a set that collides in many bands is compared
    with different candidates.
    """
    bands = materialize(
        generate_minhash_bands(skill_sets).select("band", *_GROUP_BOUND_COLUMNS)
    )
    members = bands.selectExpr(
        "band", f"stack(2, {', '.join(_GROUP_BOUND_COLUMNS)}) AS (company, posting)"
    )
    sort_key = struct(xxhash64("company", "band"), xxhash64("posting", "band"))
    bounds = (
        agg_func(column, sort_key)
        for agg_func in (min_by, max_by)
        for column in ("company", "posting")
    )
    buckets = members.groupBy("band").agg(
        *(
            bound.alias(name)
            for bound, name in zip(bounds, _GROUP_BOUND_COLUMNS, strict=True)
        )
    )
    multi_company_buckets = buckets.where("least_company != greatest_company")
    candidates = join_dimension(
        _filter_single_company_sets(bands, "band"),
        multi_company_buckets,
        "band",
        "inner",
        spread_by="seeker",
    )
    return candidates.select(
        col("seeker").alias("of_least"),
        _pick_other_company_posting("company").alias("partner"),
    ).distinct()


def _build_hashed_skill_sets(job_skills: DataFrame) -> DataFrame:
    """Collect each job's skills as 64-bit hashes, which are one fifth the size of the skill ids."""
    return collect_item_sets(
        job_skills.withColumn("skill", xxhash64("skill_id")), "job_id", "skill"
    )


def _group_bound_aggregates(
    min_company: str, min_posting: str, max_company: str, max_posting: str
) -> list[Column]:
    """Return aggregates that reduce groups or single postings to a min and max company, with one posting for each."""
    bounds = F.min(min_company), min_by(min_posting, min_company)
    bounds += F.max(max_company), max_by(max_posting, max_company)
    return [
        bound.alias(name)
        for bound, name in zip(bounds, _GROUP_BOUND_COLUMNS, strict=True)
    ]


def _pick_other_company_posting(company_col: str) -> Column:
    """Return one of the group's postings from a different company, or null if there is none."""
    differs_from_min = col(company_col) != col("least_company")
    differs_from_max = col(company_col) != col("greatest_company")
    return when(differs_from_min, col("of_least")).when(
        differs_from_max, col("of_greatest")
    )


def _filter_single_company_sets(
    skill_sets: DataFrame, *extra_columns: str
) -> DataFrame:
    """Keep skill sets used by a single ``company``. All other sets already contain a match for each of their postings."""
    single_company_sets = skill_sets.where("least_company = greatest_company")
    return single_company_sets.selectExpr(
        "of_least AS seeker", "least_company AS company", *extra_columns
    )


def _find_partners_via_hubs(hubs: DataFrame) -> DataFrame:
    buckets = hubs.groupBy(*HUB_KEY_COLUMNS, col("cost").alias("their_cost")).agg(
        *_group_bound_aggregates(*_GROUP_BOUND_COLUMNS)
    )
    candidates = join_dimension(
        _filter_single_company_sets(hubs, *HUB_KEY_COLUMNS, "hub_size", "cost"),
        buckets,
        HUB_KEY_COLUMNS,
        "inner",
        spread_by="seeker",
    )
    match_id = _pick_other_company_posting("company").alias("partner")
    return (
        candidates.where(is_within_cost_budget("their_cost"))
        .select(col("seeker").alias("of_least"), match_id)
        .dropna()
    )


def _verify_candidates(candidates: DataFrame, postings: DataFrame) -> DataFrame:
    left_sets, right_sets = (
        postings.selectExpr(f"posting AS {id_col}", f"items AS {id_col}_items")
        for id_col in candidates.columns
    )
    pairs = join_dimension(
        candidates, right_sets, "partner", "inner", spread_by="of_least"
    ).join(left_sets, "of_least")
    return pairs.where(
        jaccard_similarity("of_least_items", "partner_items") >= MIN_SIMILARITY
    ).select(candidates.columns)


def _build_time_window_edges(hubs: DataFrame) -> DataFrame:
    """Build a sparse edge list with the same connected components as all similar pairs within the maximum gap.

    Time is bucketed into slots the length of the gap. Among its matches at a hub, a posting links to the first in
    its own slot and, if within the gap, to the last in the previous slot and the first in the next slot.
    """
    hubs_with_slot = hubs.withColumn("slot", time_slot("time", MAX_REPOST_GAP))
    posting = struct("time", "job_id")
    slot_bounds = hubs_with_slot.groupBy(*HUB_KEY_COLUMNS, "cost", "slot").agg(
        F.min(posting).alias("first"), F.max(posting).alias("last")
    )
    anchors = slot_bounds.selectExpr(
        *HUB_KEY_COLUMNS,
        "cost AS their_cost",
        "stack(3, slot, first, slot - 1, first, slot + 1, last) AS (slot, anchor)",
    )
    candidates = join_dimension(
        hubs_with_slot, anchors, [*HUB_KEY_COLUMNS, "slot"], "inner", spread_by="job_id"
    )
    is_within_gap = F.abs(col("time") - col("anchor.time")) <= interval(MAX_REPOST_GAP)
    return (
        candidates.where(is_within_cost_budget("their_cost") & is_within_gap)
        .selectExpr("job_id AS a", "anchor.job_id AS b")
        .where("a != b")
    )
