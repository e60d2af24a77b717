"""Warehouse maintenance jobs."""

from pyspark.sql import DataFrame, SparkSession

from jobmart.operators.intermediate import create_local_df
from jobmart.sources.warehouse import Warehouse


def list_tables(spark: SparkSession, source: str) -> DataFrame:
    """List the folders that hold each published table, export and model. All other versions are superseded."""
    warehouse = Warehouse(spark, source)
    files_by_table = {name: warehouse.files(name) for name in warehouse.published()}
    rows = [
        (name, files.format, folder)
        for name, files in files_by_table.items()
        for folder in files.folders
    ]
    return create_local_df(
        spark, rows, "table_name string, format string, folder string"
    )
