"""Tests for warehouse commits, date-partitioned tables, exports and the shared checkpoint folder."""

import gzip
import uuid
from pathlib import Path
from unittest.mock import Mock

import pytest

from nightledger import runtime
from nightledger.model import WATERMARKS_TABLE
from nightledger.plans import loads
from nightledger.plans.setup import create_warehouse
from nightledger.runtime import materialize, run_concurrently, get_checkpoint_folder
from nightledger.sources.warehouse import Warehouse
from tests.comparing import to_multiset
from tests.support import parse_datetime, table


def test_batch_commit_is_atomic_for_readers(spark, warehouse):
    with warehouse.begin() as batch:
        batch.append("a", spark.range(1))
        batch.append("b", spark.range(1))
    previous_version_df = warehouse.read("a")

    with warehouse.begin() as batch:
        batch.append("a", spark.range(2))
        batch.replace("b", spark.range(2))
        assert [batch.read(name).count() for name in "ab"] == [3, 2]
        assert [warehouse.read(name).count() for name in "ab"] == [1, 1]
    assert [warehouse.read(name).count() for name in "ab"] == [3, 2]
    assert previous_version_df.count() == 1


def test_failed_batch_is_not_visible_to_readers(spark, warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.begin() as batch:
        run_concurrently(
            spark, lambda: batch.append("a", spark.range(1)), lambda: 1 / 0
        )
    assert not warehouse.begin().has("a")


def test_second_concurrent_writer_fails_to_commit(warehouse):
    first_batch = warehouse.begin()
    second_batch = warehouse.begin()
    first_batch.notes["by"] = "first"
    first_batch.commit()
    with pytest.raises(FileExistsError):
        second_batch.commit()
    assert warehouse.notes() == {"by": "first"}


def test_only_specified_date_partitions_are_overwritten_or_read(spark, warehouse):
    def write_partitions(label, timestamps, overwrite_days=()):
        with warehouse.begin() as batch:
            df = table(
                spark,
                "label string, time timestamp_ntz",
                [
                    (label, timestamp and parse_datetime(timestamp))
                    for timestamp in timestamps
                ],
            )
            batch.write_by_day("days", df, "time", overwrite_days)

    write_partitions("old", ["2024-03-01", "2024-03-02", "2024-03-03", None])
    write_partitions(
        "new", ["2024-03-02 10:00"], overwrite_days=["2024-03-02", "2024-03-03", None]
    )
    assert to_multiset(warehouse.read("days")) == to_multiset(
        [
            ("old", parse_datetime("2024-03-01")),
            ("new", parse_datetime("2024-03-02 10:00")),
        ]
    )
    assert len(warehouse.begin().read("days", days=["2024-03-01"]).inputFiles()) == 1


def test_superseded_folders_are_listed_but_not_deleted(spark, warehouse):
    with warehouse.begin() as batch:
        superseded_df = batch.append("a", spark.range(1))
        batch.replace("a", spark.range(2))
    warehouse.begin().append("a", spark.range(3))
    (folder,) = warehouse.superseded_folders()
    assert spark.read.parquet(folder).collect() == superseded_df.collect()


def test_cleanup_deletes_only_superseded_folders_from_current_run(spark, warehouse):
    with warehouse.begin() as batch:
        batch.append("a", spark.range(1))
    second_run = Warehouse(spark, warehouse.root)
    second_run.begin().append("a", spark.range(2))
    for row_count in (3, 4):
        with second_run.begin() as batch:
            batch.replace("a", spark.range(row_count))
    assert (len(second_run.free_superseded()), second_run.free_superseded()) == (2, [])
    (first_run_folder,) = second_run.superseded_folders()
    assert (
        spark.read.parquet(first_run_folder).count(),
        second_run.read("a").count(),
    ) == (1, 4)


def test_warehouse_is_created_once_with_watermarks_for_full_load(warehouse):
    with pytest.raises(ValueError, match="typo"):
        create_warehouse(warehouse, {"typo": "anywhere"})
    assert to_multiset(
        create_warehouse(warehouse).read(WATERMARKS_TABLE).drop("entity")
    ) == {(parse_datetime("1900-01-01"),): 4}
    with pytest.raises(FileExistsError):
        create_warehouse(warehouse)


def test_temporary_work_scope_deletes_files_from_concurrent_actions(spark):
    original_settings = spark.conf.getAll
    with runtime.passing_work(spark):
        (files,) = runtime.run_concurrently(
            spark, lambda: materialize(spark.range(2)).inputFiles()
        )
    assert files and not any(
        Path(file.removeprefix("file:")).exists() for file in files
    )
    assert spark.conf.getAll == original_settings


def test_temporary_scratch_scope_deletes_only_its_own_files(spark):
    before_df = materialize(spark.range(1))
    with runtime.passing_scratch(spark):
        scoped_files = materialize(spark.range(2)).inputFiles()
    after_df = materialize(spark.range(3))
    assert not any(Path(file.removeprefix("file:")).exists() for file in scoped_files)
    assert (before_df.count(), after_df.count()) == (1, 3)


def test_materialize_writes_to_checkpoint_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        get_checkpoint_folder(spark).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_clear_scratch_preserves_files_from_other_runs(spark, monkeypatch):
    other_run_df = materialize(spark.range(3))
    monkeypatch.setattr(runtime, "RUN_ID", uuid.uuid4().hex)
    current_run_file = Path(
        materialize(spark.range(3)).inputFiles()[0].removeprefix("file:")
    )
    assert current_run_file.exists()
    runtime.clear_scratch(spark)
    assert not current_run_file.exists()
    assert len(other_run_df.collect()) == 3


def test_cluster_requires_configured_checkpoint_folder():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)
