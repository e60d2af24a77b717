"""Table schemas and key constraints for the postings warehouse."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TEXT_LIST = ArrayType(TEXT)
FLAG = BooleanType()
MONEY = DecimalType(18, 4)

# The columns of a scraped posting in table order, with their staging data types.
POSTING_TYPES = {
    "job_title": TEXT,
    "job_title_short": TEXT,
    "job_location": TEXT,
    "job_via": TEXT,
    "job_schedule_type": TEXT,
    "job_work_from_home": FLAG,
    "search_location": TEXT,
    "job_posted_date": TimestampNTZType(),
    "job_no_degree_mention": FLAG,
    "job_health_insurance": FLAG,
    "job_country": TEXT,
    "salary_rate": TEXT,
    "salary_year_avg": MONEY,
    "salary_hour_avg": MONEY,
    "company_name": TEXT,
    "job_skills": TEXT_LIST,
    "job_type_skills": TEXT,
}
POSTING_COLUMNS = tuple(POSTING_TYPES)
FLAG_COLUMNS = ("job_work_from_home", "job_no_degree_mention", "job_health_insurance")
SALARY_COLUMNS = ("salary_year_avg", "salary_hour_avg")

# Lineage columns that identify a CSV record by its source file and position.
RECORD_KEY_TYPES = {"file_id": LongType(), "record_no": LongType()}
RECORD_KEY = tuple(RECORD_KEY_TYPES)

# The columns of the normalized jobs table, in table order.
JOB_COLUMNS = (
    "job_id",
    "job_title",
    "job_title_short",
    "company_id",
    "location_id",
    "job_via",
    "job_schedule_type",
    "job_work_from_home",
    "job_posted_date",
    "job_no_degree_mention",
    "job_health_insurance",
    "salary_rate",
    "salary_year_avg",
    "salary_hour_avg",
    "search_location",
)


class ForeignKey(NamedTuple):
    """A foreign key from ``column`` in the ``child`` table to the column of the same name in ``parent``."""

    child: str
    column: str
    parent: str

    def __str__(self) -> str:
        return f"{self.child}.{self.column}"


# Primary keys of the five normalized tables, in dependency order (parents first).
PRIMARY_KEYS = {
    "companies": "company_id",
    "locations": "location_id",
    "skills": "skill_id",
    "jobs": "job_id",
    "job_skills": "id",
}
MODEL_TABLES = tuple(PRIMARY_KEYS)
FOREIGN_KEYS = (
    ForeignKey("jobs", "company_id", "companies"),
    ForeignKey("jobs", "location_id", "locations"),
    ForeignKey("job_skills", "job_id", "jobs"),
    ForeignKey("job_skills", "skill_id", "skills"),
)


def build_schema(column_types: Mapping[str, DataType]) -> StructType:
    """Build a schema of nullable columns with the given names and types."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def text_columns(*names: str) -> dict[str, DataType]:
    """Map each column name to the string type."""
    return dict.fromkeys(names, TEXT)


TABLE_SCHEMAS = {
    "raw_postings": build_schema(
        {"src_ord": LongType(), **text_columns(*POSTING_COLUMNS)}
    ),
    "posting_files": build_schema(
        {"file_id": LongType(), **text_columns("file_name", "content")}
    ),
    "staging_jobs": build_schema({"src_ord": LongType(), **POSTING_TYPES}),
    "overlong_records": build_schema(
        {
            **RECORD_KEY_TYPES,
            "file_name": TEXT,
            "header": TEXT_LIST,
            "fields": TEXT_LIST,
        }
    ),
    "companies": build_schema(text_columns("company_id", "company_name")),
    "locations": build_schema(
        text_columns("location_id", "location_string", "country")
    ),
    "skills": build_schema(text_columns("skill_id", "skill")),
    "jobs": build_schema({name: POSTING_TYPES.get(name, TEXT) for name in JOB_COLUMNS}),
    "job_skills": build_schema(text_columns("id", "job_id", "skill_id")),
}
# Staging data loaded from files also includes lineage columns.
STAGING_LINEAGE_SCHEMA = build_schema(
    {"src_ord": LongType(), **RECORD_KEY_TYPES, **POSTING_TYPES}
)
