"""Test warehouse table publishing and the scratch directories used by jobs."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from jobmart.errors import ConfigurationError, IntegrityError, MissingInputError
from jobmart.plans.upkeep import list_tables
from jobmart.sources.files import ensure_checkpoint_dir, create_scratch_dir
from jobmart.sources.warehouse import Batch, Warehouse, read_table
from tests.support import collect_sorted_rows


def test_written_rows_are_not_visible_until_published(spark, target):
    warehouse = Warehouse(spark, target)
    written_files = warehouse.write("numbers", spark.range(3))
    with pytest.raises(MissingInputError):
        read_table(spark, target, "numbers")
    warehouse.publish({"numbers": written_files})
    assert read_table(spark, target, "numbers").count() == written_files.rows == 3


def test_reader_keeps_snapshot_when_table_is_replaced(spark, target):
    old_df = Warehouse(spark, target).replace("numbers", spark.range(1))
    new_df = Warehouse(spark, target).replace(
        "numbers", old_df.selectExpr("id + 1 AS id")
    )
    assert (collect_sorted_rows(old_df), collect_sorted_rows(new_df)) == (
        [(0,)],
        [(1,)],
    )


def test_glob_characters_in_path_are_escaped(spark, tmp_path):
    root = str(tmp_path / "run [1] of {2}")
    Warehouse(spark, root).replace("numbers", spark.range(2))
    assert read_table(spark, root, "numbers").count() == 2
    assert (
        spark.read.parquet(Warehouse(spark, root).files("numbers").pattern()).count()
        == 2
    )


def test_append_rejects_schema_mismatch(spark, target):
    warehouse = Warehouse(spark, target)
    for start in (0, 5):
        warehouse.append(
            {"numbers": warehouse.write("numbers", spark.range(start, start + 1))}
        )
    with pytest.raises(IntegrityError):
        warehouse.append(
            {"numbers": warehouse.write("numbers", spark.range(1).toDF("other"))}
        )
    assert collect_sorted_rows(read_table(spark, target, "numbers")) == [(0,), (5,)]


def test_list_tables_returns_all_data_directories(spark, target):
    warehouse = Warehouse(spark, target)
    for start in range(3):
        warehouse.append(
            {"numbers": warehouse.write("numbers", spark.range(start, start + 1))}
        )
    assert (
        spark.read.parquet(
            *(row.folder for row in list_tables(spark, target).collect())
        ).count()
        == 3
    )


def test_publish_preserves_tables_published_by_another_writer(spark, target):
    first_writer = Warehouse(spark, target)
    second_writer = Warehouse(spark, target)
    first_writer.replace("a", spark.range(1))
    second_writer.replace("b", spark.range(2))
    assert [read_table(spark, target, name).count() for name in "ab"] == [1, 2]


def test_published_batches_are_tracked_per_stream(spark, target):
    Warehouse(spark, target).replace("numbers", spark.range(1), Batch("one", 4))
    batches = [Batch("one", 4), Batch("one", 5), Batch("other", 0)]
    assert list(map(Warehouse(spark, target).has_published, batches)) == [
        True,
        False,
        False,
    ]


def test_read_as_found_omits_columns_missing_from_parquet_files(spark, tmp_path):
    spark.range(1).selectExpr("'k' AS skill_id").write.parquet(
        str(tmp_path / "skills.parquet")
    )
    assert Warehouse(spark, str(tmp_path)).read_as_found("skills").columns == [
        "skill_id"
    ]


def test_scratch_dir_is_created_under_checkpoint_dir(spark):
    scratch_dir = Path(str(create_scratch_dir(spark)).removeprefix("file:"))
    assert scratch_dir.parent == Path(
        ensure_checkpoint_dir(spark).removeprefix("file:")
    )


def test_cluster_requires_explicit_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ConfigurationError):
        ensure_checkpoint_dir(mock_spark)
