"""Date-partitioned tables whose partitions can be read or overwritten independently."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, pmod, xxhash64
from pyspark.sql.types import StructType

from ullage.storage import files
from ullage.storage.scratch import materialize

# Number of hash buckets per date. The count is fixed for each output folder on first use.
BUCKETS_SETTING = "spark.ullage.keyBuckets"
_DEFAULT_BUCKETS = 8

# A partition is compacted once this many appends have added files to it.
MAX_WRITES = 16

_FINISHED = "_FINISHED"


def collect_distinct_values(df: DataFrame, column: str) -> list:
    """Collect the sorted distinct values of a low-cardinality column, such as a date."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def _filter_by_scope(df: DataFrame, scope: DataFrame, how: str) -> DataFrame:
    """Filter with a sort-merge join, since `scope` can be as large as `df` and is unsafe to broadcast."""
    return df.join(scope.hint("merge"), scope.columns, how)


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer table stored as plain files in `<partition>=<value>` folders.

    Writes modify only the affected partitions. A rewrite that depends on existing rows is fully
    staged and marked as pending before anything is overwritten. If it is interrupted, `recover`
    completes it, so existing rows are never lost.

    With `bucket_by`, each partition folder has a subfolder per hash bucket of that key. Writes then
    treat each subfolder as a partition, identified as `<value>/bucket=<number>`.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    partition: str = "data_date"
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    bucket_by: str | None = None

    def folder(self, value) -> str:
        """Return the path of a partition."""
        return f"{self.path}/{self.partition}={value}"

    def partitions(self) -> list[str]:
        """List the existing partition values as strings."""
        prefix = f"{self.partition}="
        names = files.list_names(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def partition_name(self) -> Column:
        """Return an expression for each row's partition name, including its bucket if any."""
        name = col(self.partition).cast("string")
        return concat_ws("/bucket=", name, self._bucket) if self.bucket_by else name

    def touched_by(self, df: DataFrame) -> list[str]:
        """List the partitions that the rows of `df` belong to."""
        return collect_distinct_values(
            df.select(self.partition_name().alias("name")), "name"
        )

    def read(self, values: Iterable | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        folders = sorted(
            set(map(self.folder, self.partitions() if values is None else values))
        )
        existing_folders = [
            folder for folder in folders if files.exists(self.spark, folder)
        ]
        return (
            self._load(self.path, existing_folders)
            if existing_folders
            else self._no_rows()
        )

    def read_buckets(self, keys: DataFrame, since: date | None = None) -> DataFrame:
        """Read the buckets that `keys` hash to, in partitions on or after `since`."""
        values = [
            value for value in self.partitions() if since is None or value >= str(since)
        ]
        if self.bucket_by and values:
            buckets = collect_distinct_values(
                keys.select(self._bucket.alias("bucket")), "bucket"
            )
            values = [
                f"{value}/bucket={bucket}" for value in values for bucket in buckets
            ]
        return self.read(values)

    def read_keys(self, keys: DataFrame, since: date | None = None) -> DataFrame:
        """Read the rows that match `keys`, in partitions on or after `since`."""
        return _filter_by_scope(self.read_buckets(keys, since), keys, "left_semi")

    def append(self, df: DataFrame) -> None:
        """Append rows as new files."""
        self._partition_writer(df).mode("append").save(self.path)

    def is_crowded(self, value) -> bool:
        """Check whether a partition has had enough appends to need compaction on the next write."""
        # Part files from the same write share an ID in their names, so this counts writes.
        names = files.list_names(self.spark, self.folder(value))
        return (
            len({name.split("-")[2] for name in names if name.startswith("part-")})
            >= MAX_WRITES
        )

    def overwrite(self, df: DataFrame, values: Iterable = ()) -> None:
        """Overwrite the partitions present in `df`, and truncate any others listed in `values`."""
        previous_files = {
            value: files.list_names(self.spark, self.folder(value)) for value in values
        }
        self._partition_writer(df).option("partitionOverwriteMode", "dynamic").save(
            self.path
        )
        for value, names in previous_files.items():
            needs_folder = names or not self.bucket_by
            if (
                needs_folder
                and files.list_names(self.spark, self.folder(value)) == names
            ):
                self._writer(self._no_rows().drop(self.partition)).save(
                    self.folder(value)
                )

    def publish(self, df: DataFrame, source_versions: Mapping) -> None:
        """Overwrite partitions and write a completion marker with the source version to each."""
        self.overwrite(df, source_versions)
        for value, version in source_versions.items():
            files.write_marker(
                self.spark, f"{self.folder(value)}/{_FINISHED}", f"{version}\n"
            )

    def is_finished(self, value) -> bool:
        """Check whether a partition has a completion marker. A rewrite removes the marker."""
        return files.exists(self.spark, f"{self.folder(value)}/{_FINISHED}")

    def source_of(self, value) -> str | None:
        """Return a partition's source version, or None if its marker is missing or truncated."""
        marker = files.read_marker(self.spark, f"{self.folder(value)}/{_FINISHED}")
        return marker[:-1] if marker.endswith("\n") else None

    def upsert(
        self,
        df: DataFrame,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df.distinct(),
        key: Sequence[str] = (),
    ) -> None:
        """Upsert `df`, using `merge` to reduce new and existing rows to one row per key.

        If `key` columns are given, a partition that receives only new keys is appended to rather
        than rewritten, unless it needs compaction. If interrupted, retry the call.
        """
        self.recover()
        if not self.partitions():
            self.overwrite(merge(df))
            return
        df = materialize(merge(df))
        affected = self.touched_by(df)
        to_merge = self._in_need_of_merging(df, affected, key) if key else affected
        needs_merge = self.partition_name().isin(to_merge)
        self.rewrite(
            merge(self.read(to_merge).unionByName(df.where(needs_merge))), to_merge
        )
        if to_merge != affected:
            self.append(df.where(~needs_merge))

    def _in_need_of_merging(
        self, df: DataFrame, partitions: list, key: Sequence[str]
    ) -> list:
        # Joining on a hash is null-safe, and a collision only causes an unnecessary rewrite.
        key_hash = xxhash64(*key).alias("_key_hash")
        existing_df = self.read(partitions).select("*", key_hash)
        conflicts = set(
            self.touched_by(
                _filter_by_scope(existing_df, df.select(key_hash), "left_semi")
            )
        )
        return [
            value
            for value in partitions
            if value in conflicts or self.is_crowded(value)
        ]

    def replace(self, df: DataFrame, scope: DataFrame) -> None:
        """Replace the existing rows that match `scope` with `df`.

        `scope` contains the partition column and any key columns, and must cover every row of `df`.
        """
        self.recover()
        if not self.partitions():
            self.overwrite(df)
            return
        values = self.touched_by(scope)
        retained_df = _filter_by_scope(self.read(values), scope, "left_anti")
        self.rewrite(retained_df.unionByName(df), values)

    def sync(self, df: DataFrame, keys: DataFrame, since: date | None = None) -> None:
        """Replace rows for `keys` on or after `since` with `df`, skipping unchanged partitions."""
        self.recover()
        if not self.partitions():
            self.overwrite(df)
            return
        df = materialize(df)
        existing_df = self.read_keys(keys, since).select(*df.columns)
        diff_df = df.exceptAll(existing_df).union(existing_df.exceptAll(df))
        scope = materialize(diff_df.select(self.partition, *keys.columns).distinct())
        self.replace(_filter_by_scope(df, scope, "left_semi"), scope)

    def recover(self) -> None:
        """Commit the pending staged write, if there is one."""
        marker = files.read_marker(self.spark, self._pending_note)
        # A truncated marker means the overwrite never started, so it is safe to ignore.
        if marker.endswith("\n"):
            pending = json.loads(marker)
            staging_path = f"{self.path}/{pending['staged']}"
            self.overwrite(
                self._load(staging_path, [staging_path]), pending["partitions"]
            )
            files.write_marker(self.spark, self._pending_note)

    def rewrite(self, df: DataFrame, values: list) -> None:
        """Like `overwrite`, but stage `df` first so it can depend on the partitions it replaces."""
        if not values:
            return
        staging = files.TempFolder(self.spark, self.path, "_staging")
        self._writer(df).save(f"{staging.path}/rows")
        pending = {"staged": f"{staging.name}/rows", "partitions": values}
        files.write_marker(
            self.spark, self._pending_note, json.dumps(pending, default=str) + "\n"
        )
        self.recover()
        staging.remove()

    @cached_property
    def _bucket(self) -> Column:
        marker_path = f"{self.path.rpartition('/')[0]}/_BUCKETS"
        if not (num_buckets := files.read_marker(self.spark, marker_path)):
            num_buckets = self.spark.conf.get(BUCKETS_SETTING, str(_DEFAULT_BUCKETS))
            files.write_marker(self.spark, marker_path, num_buckets)
        return pmod(xxhash64(self.bucket_by), int(num_buckets))

    def _partition_writer(self, df: DataFrame):
        if not self.bucket_by:
            return self._writer(df).partitionBy(self.partition)
        # Rebalance so file count depends only on partition size, and sort to enable data skipping.
        partition_cols = [self.partition, "bucket"]
        sort_cols = [*partition_cols, self.bucket_by, *{"ts"} & set(df.columns)]
        rebalanced = df.withColumn("bucket", self._bucket).hint(
            "rebalance", *partition_cols
        )
        return self._writer(rebalanced.sortWithinPartitions(*sort_cols)).partitionBy(
            *partition_cols
        )

    @property
    def _pending_note(self) -> str:
        return f"{self.path}/_PENDING"

    def _no_rows(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema).limit(0)

    def _writer(self, df: DataFrame):
        return (
            df.write.format(self.file_format).options(**self.options).mode("overwrite")
        )

    def _load(self, base_path: str, folders: list[str]) -> DataFrame:
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        return (
            reader.options(basePath=base_path, **self.options)
            .load(folders)
            .drop("bucket")
        )
