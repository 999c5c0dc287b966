"""Intermediate tables, kept on the shared storage that `spark.checkpoint.dir` names."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ullage.storage.files import TempFolder

_scope: ContextVar[list[TempFolder] | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    # In local mode, all tasks run on this machine.
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder on shared storage and return its path.

    It is removed when the enclosing `scratch_scope` ends, or at application exit if there is none.
    """
    folder = TempFolder(spark, _get_scratch_root(spark), "ullage")
    scoped_folders = _scope.get()
    if scoped_folders is None:
        folder.remove_at_exit()
    else:
        scoped_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch folders created within the block on exit, so they do not accumulate."""
    folders = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new scratch folder for a trial run."""
    return output_dir or create_scratch_folder(spark)


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to `path` as Parquet, and return a DataFrame that reads them back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage for reuse, truncating the lineage.

    Unlike a cache, the written table survives executor loss and gives the optimizer its true size.
    """
    return store(rows, f"{create_scratch_folder(rows.sparkSession)}/rows")
