"""Event-driven ingestion: load landed files into bronze and trigger the build when a load completes."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from urllib.parse import urlsplit

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by
from pyspark.sql.streaming import StreamingQuery

from civicmill.operators.joins import join_lookup
from civicmill.plans.build import Build, StageResult
from civicmill.plans.ingest import LOAD_SIGNALS, ingest, loaded_files, signal_load
from civicmill.runtime.folders import Folder
from civicmill.runtime.scratch import intermediates
from civicmill.sources.files import decode_filename_sql
from civicmill.sources.inputs import LOADED_BRONZE_SCHEMA
from civicmill.sources.landing import (
    SOURCE_LABEL,
    bronze_rows,
    build_file_log,
    parse_file_records,
)
from civicmill.sources.paged import DEFAULT_PAGINATION, PageSource, Paging
from civicmill.sources.replay import MAX_FILE_AGE
from civicmill.sources.warehouse import BRONZE, FILE_LOG, Warehouse
from civicmill.streaming.batches import (
    BatchMarker,
    is_batch_committed,
    checkpoint_folder,
    start_stream,
)

FILES_PER_BATCH = 100_000


def _with_relative_filename(files: DataFrame, landing: Folder) -> DataFrame:
    """Replace each file's ``uri`` with a ``filename`` relative to the landing directory."""
    depth = urlsplit(landing.uri).path.count("/")
    path_expr = (
        f"regexp_extract(uri, '^[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/(.*)', 1)"
    )
    decoded = files.selectExpr(
        f"url_decode(replace({path_expr}, '+', '%2B')) AS path", "*"
    )
    return decoded.withColumn("filename", expr(decode_filename_sql("path"))).drop(
        "uri", "path"
    )


def _read_file_stream(landing: Folder, files_per_batch: int) -> DataFrame:
    """Stream each new file's ``filename`` and ``content``. Reads as binary so malformed files can't fail the read."""
    files = (
        landing.spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .options(
            maxFilesPerTrigger=files_per_batch,
            maxFileAge=MAX_FILE_AGE,
            recursiveFileLookup=True,
        )
        .load(landing.uri)
        .selectExpr(
            "_metadata.file_path AS uri",
            "try_validate_utf8(cast(content AS string)) AS content",
        )
    )
    return _with_relative_filename(files, landing)


def _list_batch_files(
    warehouse: Warehouse, landing: Folder, batch_id: int
) -> DataFrame:
    """List every ``filename`` in a batch from the checkpoint log, since Spark emits no row for a zero-length file."""
    source_log = checkpoint_folder(warehouse, "landing") / "sources/0"
    log_file = (
        str(batch_id) if source_log.exists(str(batch_id)) else f"{batch_id}.compact"
    )
    entries = warehouse.spark.read.json(
        source_log.uri_of(log_file), "path string, batchId bigint"
    )
    return _with_relative_filename(
        entries.filter(col("batchId") == batch_id).selectExpr("path AS uri"), landing
    )


def watch_landing(
    warehouse: Warehouse,
    landing: Folder,
    clock: Callable[[], datetime],
    files_per_batch: int = FILES_PER_BATCH,
    source_label: str = SOURCE_LABEL,
    interval: str | None = None,
) -> StreamingQuery:
    """Load each landed file into bronze exactly once. Malformed and empty files are recorded in the file log."""
    landing.create()
    if not (table := warehouse.table(BRONZE)).exists:
        table.create(LOADED_BRONZE_SCHEMA)

    def load_batch(batch: DataFrame, marker: BatchMarker) -> None:
        with warehouse.exclusive("bronze"):
            loaded = loaded_files(warehouse)
            file_log = warehouse.table(FILE_LOG)
            loaded_at = clock()
            new_files = _list_batch_files(warehouse, landing, *marker.values()).join(
                loaded, "filename", "left_anti"
            )
            with intermediates(warehouse.spark) as materialize:
                filenames = materialize(new_files)
                parsed = materialize(
                    parse_file_records(
                        join_lookup(
                            batch,
                            filenames,
                            "filename",
                            "left_semi",
                            spread=["filename"],
                        )
                    )
                )
                if not is_batch_committed(file_log, marker):
                    attempted = parsed.unionByName(
                        filenames.join(parsed, "filename", "left_anti"),
                        allowMissingColumns=True,
                    )
                    file_log.append(build_file_log(attempted, loaded_at), marker)
                warehouse.table(BRONZE).append(
                    bronze_rows(parsed, loaded_at, source_label)
                )
            signal_load(warehouse)

    return start_stream(
        warehouse,
        "landing",
        _read_file_stream(landing, files_per_batch),
        load_batch,
        interval=interval,
    )


def get_malformed_files(warehouse: Warehouse) -> DataFrame:
    """Return files that failed to parse as a JSON array on their latest attempt, including zero-length files."""
    last_outcomes = (
        warehouse.read(FILE_LOG)
        .groupBy("filename")
        .agg(max_by("outcome", "extracted_at").alias("last"))
    )
    return last_outcomes.filter("last = 'rejected'").select("filename")


def watch_loads(
    warehouse: Warehouse, callback: Callable[[], object], interval: str | None = None
) -> StreamingQuery:
    """Invoke ``callback`` after a load completes, once for all loads signalled since the previous call."""
    folder = warehouse.folder / LOAD_SIGNALS
    folder.create()
    signals = warehouse.spark.readStream.json(folder.uri, "bronze_version bigint")
    return start_stream(
        warehouse, "loads", signals, lambda *_: callback(), interval=interval
    )


def source_to_dashboard(
    source: PageSource,
    landing: Folder,
    loaded_at: datetime,
    build: Build,
    paging: Paging = DEFAULT_PAGINATION,
) -> list[StageResult]:
    """Run the pipeline end to end: extract, land, load, and build if any new data was loaded."""
    results: list[StageResult] = []
    ingest(build.warehouse, source, landing, loaded_at, paging)
    watch_loads(build.warehouse, lambda: results.extend(build.run())).awaitTermination()
    return results
