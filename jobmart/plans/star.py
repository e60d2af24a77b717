"""Build the star schema: five dimensions, the posting fact table, and the posting-to-skill bridge table.

Rebuilding a dimension assigns surrogate keys in name order and publishes it atomically with the table that references
it. All other jobs preserve existing surrogate keys and assign new ones after the current maximum.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    month,
    quarter,
    sequence,
    weekday,
    when,
    year,
    zeroifnull,
)

from jobmart.errors import IntegrityError
from jobmart.functions.periods import date_key, to_day
from jobmart.operators.checks import TableReader
from jobmart.operators.combine import find_new_rows, union_all
from jobmart.operators.intermediate import materialize
from jobmart.operators.joins import join_dimension, join_dimensions
from jobmart.operators.numbering import with_surrogate_key
from jobmart.plans import model
from jobmart.plans.loads import load_new_rows
from jobmart.plans.suites import publish_if_keys_hold
from jobmart.schemas import FLAG_COLUMNS, SALARY_COLUMNS, ForeignKey
from jobmart.session import run_concurrently
from jobmart.sources.warehouse import Files, Warehouse, read_table

FACT_TABLE = "fact_job_postings"
BRIDGE_TABLE = "bridge_job_skills"

# Each flag's dimension column name and its bit value in flags_key, in FLAG_COLUMNS order.
FLAG_WEIGHTS = {"is_remote": 4, "no_degree_mention": 2, "health_insurance": 1}

FACT_FOREIGN_KEYS = (
    ForeignKey(FACT_TABLE, "flags_key", "dim_job_flags"),
    ForeignKey(FACT_TABLE, "date_key", "dim_date"),
    ForeignKey(FACT_TABLE, "location_key", "dim_location"),
    ForeignKey(FACT_TABLE, "company_key", "dim_company"),
)
BRIDGE_FOREIGN_KEYS = (
    ForeignKey(BRIDGE_TABLE, "job_id", FACT_TABLE),
    ForeignKey(BRIDGE_TABLE, "skill_key", "dim_skill"),
)


@dataclass(frozen=True)
class Dimension:
    """A dimension with an integer surrogate ``key``, referenced by the ``holder`` table.

    ``members`` reads its rows from the model. Keys are assigned in ``order``, whose last column is the natural key.
    """

    name: str
    key: str
    order: tuple[str, ...]
    holder: str
    members: Callable[[TableReader], DataFrame]

    @property
    def identity(self) -> str:
        """The name of the natural key column."""
        return self.order[-1]

    def numbered(self, members: DataFrame, after: int = 0) -> DataFrame:
        """Assign sequential surrogate keys starting at ``after + 1``."""
        return with_surrogate_key(members, self.order, self.key, after + 1)

    def last_key(self, stored: DataFrame) -> int:
        """Return the maximum surrogate key, or 0 if there is none."""
        return stored.agg(zeroifnull(F.max(self.key))).first()[0]

    def keys(self, dimension_df: DataFrame) -> DataFrame:
        """Return exactly one surrogate key per natural key, to prevent join fan-out."""
        return dimension_df.groupBy(self.identity).agg(F.min(self.key).alias(self.key))

    def rebuilt(self, read: TableReader) -> DataFrame:
        """Rebuild the dimension from the model with new surrogate keys."""
        return self.numbered(self.members(read))

    def extended(self, read: TableReader, warehouse: Warehouse) -> DataFrame:
        """Return the stored dimension upserted from the model, preserving all existing members and their keys."""
        if not warehouse.has(self.name):
            return self.rebuilt(read)
        stored = warehouse.read(self.name)
        members = self.members(read)
        updated_members = stored.select(self.key, self.identity).join(
            members, self.identity
        )
        new_members = self.numbered(
            find_new_rows(members, stored, self.identity), self.last_key(stored)
        )
        return union_all(
            [
                find_new_rows(stored, members, self.identity),
                updated_members,
                new_members,
            ]
        )


def _read_distinct_locations(read: TableReader) -> DataFrame:
    return (
        read("locations")
        .groupBy("location_string")
        .agg(F.min("country").alias("country"))
    )


COMPANY_DIMENSION = Dimension(
    "dim_company",
    "company_key",
    ("company_name", "company_id"),
    FACT_TABLE,
    lambda read: read("companies"),
)
LOCATION = Dimension(
    "dim_location",
    "location_key",
    ("location_string",),
    FACT_TABLE,
    _read_distinct_locations,
)
SKILL_DIMENSION = Dimension(
    "dim_skill",
    "skill_key",
    ("skill", "skill_id"),
    BRIDGE_TABLE,
    lambda read: read("skills"),
)


def flags_key() -> Column:
    """Encode a job's three flags as a bitmask from 0 to 7, treating null as false."""
    weights = zip(FLAG_COLUMNS, FLAG_WEIGHTS.values(), strict=True)
    return sum(when(col(flag), weight).otherwise(0) for flag, weight in weights)


def posting_date_range() -> Column:
    """Return an aggregate expression listing every date from the earliest posting to the latest."""
    return sequence(F.min(to_day("job_posted_date")), F.max(to_day("job_posted_date")))


def date_dimension(jobs: DataFrame) -> DataFrame:
    """Build one row per day in the posting date range. ``day_of_week`` runs from 1 (Monday) to 7 (Sunday)."""
    return jobs.agg(explode(posting_date_range()).alias("day")).select(
        date_key("day").alias("date_key"),
        year("day").alias("year"),
        month("day").alias("month"),
        quarter("day").alias("quarter"),
        (weekday("day") + 1).alias("day_of_week"),
    )


def flag_dimension(spark: SparkSession) -> DataFrame:
    """Build a junk dimension with all eight combinations of the three flags."""
    key = col("id").cast("int")
    flags = [
        (key.bitwiseAND(weight) > 0).alias(name)
        for name, weight in FLAG_WEIGHTS.items()
    ]
    return spark.range(0, 2 ** len(flags), numPartitions=1).select(
        key.alias("flags_key"), *flags
    )


def posting_facts(
    jobs: DataFrame,
    locations: DataFrame,
    dim_company: DataFrame,
    dim_location: DataFrame,
) -> DataFrame:
    """Build one fact row per job. A dimension key is null when the job's value is missing or unmatched."""
    location_lookup = model.deduplicate_locations(locations).join(
        dim_location, "location_string"
    )
    key_lookups = {
        # Materialize the lookup so Spark knows its size and can broadcast it when small instead of shuffling the jobs.
        "location_id": materialize(
            model.pack_keys(location_lookup.select("location_id", "location_key"))
        ),
        "company_id": COMPANY_DIMENSION.keys(model.pack_keys(dim_company)),
    }
    facts = model.pack_keys(jobs).withColumns(
        {"date_key": date_key("job_posted_date"), "flags_key": flags_key()}
    )
    joined = model.unpack_keys(join_dimensions(facts, key_lookups, spread_by="job_id"))
    return joined.select(
        "job_id",
        "company_key",
        "location_key",
        "date_key",
        "flags_key",
        *SALARY_COLUMNS,
    )


def build_skill_bridge(
    job_skills: DataFrame, jobs: DataFrame, dim_skill: DataFrame
) -> DataFrame:
    """Return the ``job_id`` and ``skill_key`` of every link whose job and skill both exist."""
    links = model.join_skills(model.pack_keys(job_skills), model.pack_keys(dim_skill))
    return model.unpack_keys(
        model.join_jobs(links, model.pack_keys(jobs)).select("job_id", "skill_key")
    )


def build_star_schema(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild all seven star schema tables atomically and return the postings joined to their dimensions."""
    warehouse = Warehouse(spark, target)
    _publish_star_schema(Warehouse(spark, source).read, warehouse, Dimension.rebuilt)
    return _denormalize_star_schema(warehouse)


def refresh_star_schema(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load staging into the target model and refresh its star schema, preserving existing surrogate keys.

    If the target has no star schema, one is first built from the pre-load model. Returns every fact row with its
    dimension attributes and its previous surrogate keys.
    """
    source_warehouse = Warehouse(spark, source)
    warehouse = Warehouse(spark, target)
    upsert_dimension = partial(Dimension.extended, warehouse=warehouse)
    if not warehouse.has(FACT_TABLE):
        _publish_star_schema(
            partial(warehouse.read_or_start_from, source_warehouse),
            warehouse,
            upsert_dimension,
        )
    previous_keys = warehouse.read(FACT_TABLE).selectExpr(
        "job_id",
        "false AS is_new",
        "company_key AS previous_company_key",
        "location_key AS previous_location_key",
    )
    load_new_rows(source_warehouse, warehouse)
    _publish_star_schema(warehouse.read, warehouse, upsert_dimension)

    dimensions = {
        dimension.key: warehouse.read(dimension.name)
        for dimension in (COMPANY_DIMENSION, LOCATION)
    }
    enriched = join_dimensions(
        model.pack_keys(warehouse.read(FACT_TABLE)), dimensions, spread_by="job_id"
    )
    facts = model.with_skill_lists(enriched, _read_bridge_with_skills(warehouse)).join(
        model.pack_keys(previous_keys), "job_id", "left"
    )
    return model.unpack_keys(facts.fillna(True, "is_new")).select(
        "job_id",
        "is_new",
        "company_name",
        "location_string",
        "country",
        "date_key",
        "flags_key",
        "skills",
        "company_key",
        "previous_company_key",
        "location_key",
        "previous_location_key",
    )


def dim_company(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the company dimension and atomically rekey the fact table, if it exists."""
    return _reassign_surrogate_keys(
        COMPANY_DIMENSION, Warehouse(spark, source).read, Warehouse(spark, target)
    )


def dim_location(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the location dimension with one row per location string, and rekey the fact table, if it exists."""
    return _reassign_surrogate_keys(
        LOCATION, Warehouse(spark, source).read, Warehouse(spark, target)
    )


def dim_skill(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Rebuild the skill dimension and atomically rekey the bridge table, if it exists."""
    return _reassign_surrogate_keys(
        SKILL_DIMENSION, Warehouse(spark, source).read, Warehouse(spark, target)
    )


def dim_date(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Rebuild the date dimension, including days without postings."""
    return Warehouse(spark, target).replace(
        "dim_date", date_dimension(read_table(spark, source, "jobs"))
    )


def dim_job_flags(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild the flags dimension and return it with the posting count for each combination."""
    counts = (
        read_table(spark, source, "jobs")
        .groupBy(flags_key().alias("flags_key"))
        .count()
    )
    flags = Warehouse(spark, target).replace("dim_job_flags", flag_dimension(spark))
    return flags.join(counts, "flags_key", "left").select(
        *flags.columns, zeroifnull("count").alias("postings")
    )


def fact_job_postings(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the company and location dimensions, then rebuild the posting fact table against them."""
    read = Warehouse(spark, source).read
    warehouse = Warehouse(spark, target)
    builders = {
        dimension.name: partial(dimension.extended, read, warehouse)
        for dimension in (COMPANY_DIMENSION, LOCATION)
    }
    written = _build_and_write(warehouse, builders)
    facts = posting_facts(
        read("jobs"), read("locations"), *map(warehouse.load, written.values())
    )
    warehouse.publish(written | {FACT_TABLE: warehouse.write(FACT_TABLE, facts)})
    return warehouse.read(FACT_TABLE)


def bridge_job_skills(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Upsert the skill dimension, rebuild the bridge table against it, and return the bridge with skill names."""
    read = Warehouse(spark, source).read
    warehouse = Warehouse(spark, target)
    skill_files = warehouse.write(
        SKILL_DIMENSION.name, SKILL_DIMENSION.extended(read, warehouse)
    )
    bridge_files = warehouse.write(
        BRIDGE_TABLE,
        build_skill_bridge(
            read("job_skills"), read("jobs"), warehouse.load(skill_files)
        ),
    )
    warehouse.publish({SKILL_DIMENSION.name: skill_files, BRIDGE_TABLE: bridge_files})
    return model.unpack_keys(
        _read_bridge_with_skills(warehouse).select("job_id", "skill_key", "skill")
    )


def extend_dim_company(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append new companies from staging to ``dim_company``, preserving the surrogate keys that facts reference.

    The first run builds the dimension from ``companies``.
    """
    source_warehouse = Warehouse(spark, source)
    warehouse = Warehouse(spark, target)
    staged_companies = model.companies_of(source_warehouse.read("staging_jobs"))
    if not warehouse.has("dim_company"):
        warehouse.replace(
            "dim_company", COMPANY_DIMENSION.rebuilt(source_warehouse.read)
        )

    stored = warehouse.read("dim_company")
    max_key = COMPANY_DIMENSION.last_key(stored)
    new_members = COMPANY_DIMENSION.numbered(
        find_new_rows(staged_companies, stored, "company_name"), max_key
    )
    warehouse.append({"dim_company": warehouse.write("dim_company", new_members)})

    is_new = col("company_key") > max_key
    previous_key = when(~is_new, col("company_key")).alias("previous_key")
    return warehouse.read("dim_company").select(
        "company_name", "company_key", previous_key, is_new.alias("is_new")
    )


def _publish_star_schema(
    read: TableReader,
    warehouse: Warehouse,
    build_dimension: Callable[[Dimension, TableReader], DataFrame],
) -> None:
    """Validate keys and publish all seven tables atomically. ``build_dimension`` builds each ``Dimension`` table."""
    jobs, observation = read("jobs"), Observation()
    build_dim_date = partial(
        date_dimension,
        jobs.select("job_posted_date").observe(observation, count("*").alias("jobs")),
    )
    builders = {
        dimension.name: partial(build_dimension, dimension, read)
        for dimension in (COMPANY_DIMENSION, LOCATION, SKILL_DIMENSION)
    }
    builders |= {
        "dim_date": build_dim_date,
        "dim_job_flags": partial(flag_dimension, warehouse.spark),
    }
    written = _build_and_write(warehouse, builders)
    companies, locations, skills = (
        warehouse.load(written[dimension.name])
        for dimension in (COMPANY_DIMENSION, LOCATION, SKILL_DIMENSION)
    )
    facts = posting_facts(jobs, read("locations"), companies, locations)
    written |= warehouse.write_all(
        {
            FACT_TABLE: facts,
            BRIDGE_TABLE: build_skill_bridge(read("job_skills"), jobs, skills),
        }
    )

    # Retried tasks can be double-counted in observed metrics, so confirm a mismatch with an explicit count.
    if (
        written[FACT_TABLE].rows != observation.get["jobs"]
        and written[FACT_TABLE].rows != jobs.count()
    ):
        raise IntegrityError("the fact table does not have one row per job")
    publish_if_keys_hold(
        warehouse,
        written,
        {FACT_TABLE: "job_id"},
        FACT_FOREIGN_KEYS + BRIDGE_FOREIGN_KEYS,
    )


def _reassign_surrogate_keys(
    dimension: Dimension, read: TableReader, warehouse: Warehouse
) -> DataFrame:
    """Rebuild a dimension and remap the foreign keys that reference it. Members still referenced are retained."""
    name, key = dimension.name, dimension.key
    if not warehouse.has(dimension.holder):
        return warehouse.replace(name, dimension.rebuilt(read))
    stored = warehouse.read(name)
    referencing_df = warehouse.read(dimension.holder)
    members = dimension.members(read)
    retained_members = find_new_rows(stored, members, dimension.identity).join(
        referencing_df.select(key).distinct(), key, "left_semi"
    )
    files = warehouse.write(
        name, dimension.numbered(members.unionByName(retained_members.drop(key)))
    )

    new_keys = dimension.keys(warehouse.load(files)).withColumnRenamed(key, "new_key")
    joined = join_dimension(
        referencing_df,
        stored.join(new_keys, dimension.identity).select(key, "new_key"),
        key,
        spread_by="job_id",
    )
    rekeyed = joined.withColumn(key, col("new_key")).select(referencing_df.columns)
    warehouse.publish(
        {name: files, dimension.holder: warehouse.write(dimension.holder, rekeyed)}
    )
    return warehouse.read(name)


def _read_bridge_with_skills(warehouse: Warehouse) -> DataFrame:
    """Read the bridge table joined to the skill dimension, with ``job_id`` packed."""
    bridge = model.pack_keys(warehouse.read(BRIDGE_TABLE))
    return join_dimension(
        bridge,
        warehouse.read(SKILL_DIMENSION.name),
        SKILL_DIMENSION.key,
        "inner",
        spread_by="job_id",
    )


def _build_and_write(
    warehouse: Warehouse, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, Files]:
    """Build and write dimensions concurrently, since assigning surrogate keys triggers Spark jobs of its own."""
    return run_concurrently(
        warehouse.spark, lambda name: warehouse.write(name, builders[name]()), builders
    )


def _denormalize_star_schema(warehouse: Warehouse) -> DataFrame:
    dimensions = {
        foreign_key.column: warehouse.read(foreign_key.parent)
        for foreign_key in FACT_FOREIGN_KEYS
    }
    postings = join_dimensions(
        warehouse.read(FACT_TABLE), dimensions, spread_by="job_id"
    )
    return model.with_link_counts(
        postings, warehouse.read(BRIDGE_TABLE), "skill_count"
    ).select(
        "job_id",
        "company_name",
        "location_string",
        "country",
        "year",
        "quarter",
        "month",
        "day_of_week",
        *FLAG_WEIGHTS,
        *SALARY_COLUMNS,
        "skill_count",
    )
