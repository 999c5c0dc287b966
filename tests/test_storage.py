"""Tests for partitioned table writes, crash recovery and cleanup of shared scratch storage."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.comparing import files_under
from ullage.operators.keyed import last_per_key
from ullage.plans.archive import clean_raw_samples
from ullage.storage.partitioned import BUCKETS_SETTING, PartitionedTable
from ullage.storage.scratch import materialize, scratch_scope

SCHEMA = "key string, value int, data_date date"
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
EXISTING_ROWS = [("a", 1, MONDAY), ("b", 2, MONDAY), ("a", 3, TUESDAY)]


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA)
    table.overwrite(spark.createDataFrame(EXISTING_ROWS, SCHEMA))
    return table


def test_replace_can_empty_a_partition(spark, table):
    scope_df = spark.createDataFrame([("a", TUESDAY)], "key string, data_date date")
    table.replace(spark.createDataFrame([], SCHEMA), scope_df)
    assert set(table.read().collect()) == set(EXISTING_ROWS[:2])


def test_sync_skips_unchanged_partitions(spark, table):
    monday_files = files_under(Path(table.folder(MONDAY)))
    df = spark.createDataFrame([("a", 1, MONDAY), ("a", 4, TUESDAY)], SCHEMA)
    table.sync(df, df.select("key"))
    assert set(table.read().collect()) == {*EXISTING_ROWS[:2], ("a", 4, TUESDAY)}
    assert files_under(Path(table.folder(MONDAY))) == monday_files


def test_upsert_recovers_from_crash_after_partition_is_cleared(
    spark, table, monkeypatch
):
    original_overwrite = PartitionedTable.overwrite

    def clear_and_fail(self, df, values):
        original_overwrite(self, df.limit(0), values)
        raise InterruptedError

    new_rows_df = spark.createDataFrame([("c", 5, MONDAY)], SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "overwrite", clear_and_fail)
        table.upsert(new_rows_df)
    assert table.read([MONDAY]).isEmpty()

    table.upsert(new_rows_df)
    assert sorted(table.read().collect()) == sorted([*EXISTING_ROWS, ("c", 5, MONDAY)])


def upsert_max_value(table, rows):
    def keep_max_value(candidates_df):
        return last_per_key(candidates_df, ["key", "data_date"], ["value"])

    table.upsert(
        table.spark.createDataFrame(rows, SCHEMA), keep_max_value, ["key", "data_date"]
    )


def test_upsert_appends_new_keys_and_rewrites_only_for_existing_keys(table):
    monday_files = files_under(Path(table.folder(MONDAY)))
    upsert_max_value(table, [(None, 5, MONDAY), ("a", 6, TUESDAY)])
    assert monday_files.items() < files_under(Path(table.folder(MONDAY))).items()
    upsert_max_value(table, [(None, 7, MONDAY)])
    expected = [*EXISTING_ROWS[:2], ("a", 6, TUESDAY), (None, 7, MONDAY)]
    assert table.read().orderBy("value").collect() == expected


def test_upsert_compacts_appended_files_and_is_idempotent(table, monkeypatch):
    monkeypatch.setattr("ullage.storage.partitioned.MAX_WRITES", 2)
    new_rows = [(key, value, TUESDAY) for value, key in enumerate("bcd", 4)]
    for row in (new_rows[0], *new_rows):
        upsert_max_value(table, [row])
        assert len(list(Path(table.folder(TUESDAY)).glob("*.parquet"))) <= 2
    assert table.read().orderBy("value").collect() == [*EXISTING_ROWS, *new_rows]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert file.exists()
    assert not file.exists()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert file.is_relative_to(urlparse(checkpoint_dir).path)


def test_files_per_day_depend_on_bucket_count_not_shuffle_partitions(
    spark, configure, plant_dir, tmp_path
):
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure(BUCKETS_SETTING, 2)
    clean_raw_samples(spark, plant_dir, str(tmp_path))
    partitions = list((tmp_path / "clean_samples").glob("data_date=*"))
    assert partitions and all(
        len(list(partition.glob("*/*.parquet"))) <= 2 for partition in partitions
    )
