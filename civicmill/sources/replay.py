"""Read bronze as a stream and replay stored bronze data to backfill streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from civicmill.functions.temporal import timestamp_literal
from civicmill.runtime.scratch import temporary_folder
from civicmill.runtime.sizes import input_file_count
from civicmill.runtime.splits import small_splits
from civicmill.sources.inputs import LOADED_BRONZE_SCHEMA

Job = Callable[[DataFrame], StreamingQuery]

# By default a file stream ignores files that are a week older than the newest it has seen.
MAX_FILE_AGE = "36500d"


def read_bronze_stream(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream bronze rows from Parquet files anywhere under ``location``, regardless of file age."""
    reader = spark.readStream.schema(LOADED_BRONZE_SCHEMA).options(
        recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(location)


def replay_files(spark: SparkSession, location: str, job: Job, batches: int) -> None:
    """Replay stored bronze data through a streaming job that doesn't depend on row order.

    Files are read in place. If there are fewer files than batches, they are first split into temporary files.
    """
    bronze = spark.read.schema(LOADED_BRONZE_SCHEMA).parquet(
        location, recursiveFileLookup=True
    )
    with temporary_folder(spark, "pieces") as temp_folder, small_splits(spark):
        if input_file_count(bronze) < batches:
            rows_per_file = (
                bronze.count() // (batches * spark.sparkContext.defaultParallelism) + 1
            )
            bronze.write.option("maxRecordsPerFile", rows_per_file).parquet(
                temp_folder.uri
            )
            location, bronze = temp_folder.uri, spark.read.schema(
                LOADED_BRONZE_SCHEMA
            ).parquet(temp_folder.uri)
        job(
            read_bronze_stream(
                spark, location, ceil(input_file_count(bronze) / batches)
            )
        ).awaitTermination()


def replay_loads(bronze: DataFrame, job: Job, batches: int) -> None:
    """Replay bronze through a job that needs complete loads in order, resuming from its checkpoint for each batch."""
    spark = bronze.sparkSession
    with temporary_folder(spark, "inbox") as input_folder, small_splits(spark):
        for batch in _split_by_load_time(bronze, batches):
            batch.write.mode("append").parquet(input_folder.uri)
            job(read_bronze_stream(spark, input_folder.uri)).awaitTermination()


def _split_by_load_time(bronze: DataFrame, num_ranges: int) -> list[DataFrame]:
    """Split bronze into consecutive, equal-width ranges of load time. Each load stays within a single range."""
    min_time, max_time = bronze.selectExpr(
        "min(extracted_at)", "max(extracted_at)"
    ).first()
    if min_time == max_time:
        return [bronze]
    boundaries = [
        timestamp_literal(min_time + (max_time - min_time) * i / num_ranges)
        for i in range(1, num_ranges)
    ]
    loaded_before = [
        "false",
        *(f"extracted_at < {boundary}" for boundary in boundaries),
        "true",
    ]
    return [
        bronze.filter(f"NOT ({start}) AND {end}")
        for start, end in pairwise(loaded_before)
    ]
