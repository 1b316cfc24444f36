"""Materialize intermediate results in the cluster's shared folder, so they survive executor loss."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from civicmill.runtime.folders import Folder, TemporaryPath
from civicmill.runtime.splits import read_with_small_splits

Materializer = Callable[[DataFrame], DataFrame]

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Keep row groups small: a row may hold a full page of records, and a reader may decompress a whole row group at once.
_ROW_GROUP_BYTES = 16 * 1024**2


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    location = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if location:
        return location.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="civicmill-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def new_scratch_location(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/civicmill-{purpose}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession, purpose: str) -> TemporaryPath:
    """Return a unique path in the shared folder that is deleted when its ``with`` block exits."""
    return Folder(spark, get_shared_folder(spark)).temporary(f"civicmill-{purpose}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back.

    This truncates lineage, freezes non-deterministic values and gives Spark accurate size statistics.
    """
    return _write_and_read_back(
        rows.sparkSession, rows, new_scratch_location(rows.sparkSession, "rows")
    )


@contextmanager
def materialized(
    spark: SparkSession, rows: DataFrame, bulky: bool = False
) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block, reading them back in the ``spark`` session."""
    with temporary_folder(spark, "rows") as folder:
        yield _write_and_read_back(spark, rows, folder.uri, bulky)


@contextmanager
def intermediates(spark: SparkSession, bulky: bool = False) -> Iterator[Materializer]:
    """Yield a function that materializes intermediate DataFrames. Its files are deleted when the block exits.

    Set ``bulky`` for data that is much larger in memory than on disk, to read it back in small splits.
    """
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(materialized(spark, rows, bulky))


def _write_and_read_back(
    spark: SparkSession, rows: DataFrame, location: str, bulky: bool = False
) -> DataFrame:
    rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(location)

    def read_parquet(session: SparkSession) -> DataFrame:
        return session.read.schema(rows.schema).parquet(location)

    return read_with_small_splits(spark, read_parquet) if bulky else read_parquet(spark)
