"""File exports for consumers outside Spark.

``<target>/<export>/CURRENT`` is a one-line pointer file naming the sibling directory that holds the export. A rerun
writes a new directory and then updates the pointer, so consumers never see a partial export or lose the one they
are reading.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, asc_nulls_last, desc_nulls_last

from jobmart.operators.numbering import with_row_number
from jobmart.plans.model import denormalize
from jobmart.sources.warehouse import Warehouse, read_table


def sorted_postings_export(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export all staged postings sorted by company, then newest first. File names follow the same order."""
    sort_order = [
        asc_nulls_last("company_name"),
        desc_nulls_last("job_posted_date"),
        asc("src_ord"),
    ]
    numbered = with_row_number(
        read_table(spark, source, "staging_jobs"), sort_order, "row_no"
    )
    exported = _write_export(
        Warehouse(spark, target), "sorted_postings", numbered, "parquet"
    )
    return exported.select("src_ord", "row_no", "company_name", "job_posted_date")


def export_job_documents(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export one denormalized document per job as JSON Lines, and return the documents read back from the export."""
    documents = denormalize(Warehouse(spark, source).read).select(
        "job_id",
        "job_title",
        "job_posted_date",
        "salary_year_avg",
        "company_name",
        "location_string",
        "country",
        "skills",
    )
    return _write_export(Warehouse(spark, target), "job_documents", documents, "json")


def _write_export(
    warehouse: Warehouse, name: str, df: DataFrame, file_format: str
) -> DataFrame:
    files = warehouse.write(name, df, file_format)
    warehouse.publish({name: files})
    (warehouse.root / f"{name}/CURRENT").write_text(
        files.folders[0].rpartition("/")[2] + "\n"
    )
    return warehouse.load(files)
