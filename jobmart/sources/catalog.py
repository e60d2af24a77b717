"""Register warehouse tables and SQL views in the Spark catalog.

Registrations persist across sessions only if the catalog is backed by a metastore.
"""

from pyspark.sql import SparkSession

from jobmart.functions.text import quoted_name
from jobmart.schemas import TABLE_SCHEMAS
from jobmart.sources.files import glob_escaped
from jobmart.sources.warehouse import Warehouse

STAGING_NAMESPACE = "staging"
STAGING_TABLE = f"{STAGING_NAMESPACE}.staging_jobs"


def create_namespace(warehouse: Warehouse, namespace: str) -> None:
    """Create a namespace if it does not exist."""
    location = _to_sql_literal(f"{warehouse.root}/{namespace}.db")
    warehouse.spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {location}"
    )


def register_view(
    spark: SparkSession, name: str, query: str, comment: str = ""
) -> None:
    """Create or replace a permanent view."""
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} COMMENT {_to_sql_literal(comment)} AS {query}"
    )


def register_table(warehouse: Warehouse, name: str) -> None:
    """Register the warehouse table ``namespace.table`` as an external table. It must have exactly one folder.

    An existing table has its location updated rather than being dropped, so it stays available to readers.
    """
    spark = warehouse.spark
    files = warehouse.files(name)
    (location,) = map(_to_sql_literal, files.folders)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {location}")
    else:
        spark.sql(
            f"CREATE TABLE {name} ({files.schema.toDDL()}) USING parquet LOCATION {location}"
        )


def register_staging(warehouse: Warehouse) -> None:
    """Register the warehouse's staging data as the view ``staging.staging_jobs``. Dependent views see later loads."""
    files = warehouse.files("staging_jobs")
    schema = TABLE_SCHEMAS["staging_jobs"]
    select_exprs = (
        f"CAST({field.name if files.folders else 'NULL'} AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    path = (
        glob_escaped(files.folders[0]) if len(files.folders) == 1 else files.pattern()
    )
    source_clause = (
        f"FROM parquet.{quoted_name(path)}" if files.folders else "WHERE false"
    )
    register_view(
        warehouse.spark,
        STAGING_TABLE,
        f"SELECT {', '.join(select_exprs)} {source_clause}",
        _describe_staging_source(warehouse),
    )


def follow_staging(warehouse: Warehouse) -> None:
    """Refresh the ``staging.staging_jobs`` view after a load, if it is registered for this warehouse."""
    catalog = warehouse.spark.catalog
    if catalog.tableExists(STAGING_TABLE) and catalog.getTable(
        STAGING_TABLE
    ).description == _describe_staging_source(warehouse):
        register_staging(warehouse)


def _describe_staging_source(warehouse: Warehouse) -> str:
    return f"The current staging_jobs of {warehouse.root}"


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
