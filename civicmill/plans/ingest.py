"""Extract the paginated source to the landing area and load the landed files into bronze."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from civicmill.plans.increments import get_unprocessed_loads
from civicmill.quality.profile import PAGE_COUNTERS, profile_pages
from civicmill.runtime.folders import Folder
from civicmill.runtime.scratch import materialize, materialized
from civicmill.sources.files import list_files, read_files
from civicmill.sources.landing import (
    SOURCE_LABEL,
    bronze_rows,
    build_file_log,
    land_pages,
    with_page_filenames,
    extract_page_records,
    parse_file_records,
)
from civicmill.sources.paged import (
    DEFAULT_PAGINATION,
    PAGE_KEY,
    PageSource,
    Paging,
    SourceUnavailableError,
    pulled_pages,
)
from civicmill.sources.warehouse import (
    BRONZE,
    FILE_LOG,
    LOADED_FILES,
    PAGE_LOG,
    Warehouse,
)

LOAD_SIGNALS = "signals/bronze_loaded"


def extract(
    warehouse: Warehouse,
    source: PageSource,
    landing: Folder,
    pagination: Paging = DEFAULT_PAGINATION,
) -> DataFrame:
    """Fetch, profile and land the source's pages. Return the landing area's file listing so callers can reuse it.

    Once all pages have landed, the run is recorded in the page log, including failed pages, and is not fetched
    again. If the source goes down mid-run, the received pages are landed, and the run raises and stays incomplete.
    """
    with warehouse.exclusive("extract"):
        page_log = warehouse.table(PAGE_LOG)
        finished_runs_df = (
            page_log.read().select("run_id").distinct() if page_log.exists else None
        )
        with pulled_pages(
            warehouse.spark, source, pagination, finished_runs_df
        ) as fetched_df:
            pages_df = with_page_filenames(fetched_df)
            with materialized(
                warehouse.spark, _with_page_profile(pages_df)
            ) as log_entries_df:
                files_df = land_pages(landing, pages_df)
                if source.has_gone_down(fetched_df, pagination):
                    raise SourceUnavailableError(
                        "The source stopped answering. Repeat the run to finish it."
                    )
                page_log.append(log_entries_df)
        return files_df


def _with_page_profile(pages_df: DataFrame) -> DataFrame:
    profile_df = profile_pages(extract_page_records(pages_df), PAGE_KEY).select(
        *PAGE_KEY, *PAGE_COUNTERS
    )
    return pages_df.drop("body").join(profile_df, PAGE_KEY, "left")


def loaded_files(warehouse: Warehouse) -> DataFrame:
    """Return the ``filename`` and ``bronze_rows`` of the files in bronze. The caller must hold the bronze lease.

    The manifest tracks bronze's versions and reads only the rows appended since the last call, so it stays
    consistent with bronze even if a job fails midway. It is rebuilt only after rows are removed from bronze.
    """
    bronze_table = warehouse.table(BRONZE)
    manifest_table = warehouse.table(LOADED_FILES)
    if not bronze_table.exists:
        return warehouse.spark.sql("SELECT '' AS filename, 0L AS bronze_rows LIMIT 0")
    is_append_only = manifest_table.exists and bronze_table.changes_since(
        manifest_table.notes["bronze_version"]
    ) <= {"append"}
    increment = get_unprocessed_loads(
        bronze_table, manifest_table.notes if is_append_only else {}
    )
    if increment.rows is not None:
        row_counts_df = increment.rows.groupBy("filename").agg(
            count("*").alias("bronze_rows")
        )
        manifest_table.replace(
            row_counts_df, periods=[] if is_append_only else None, notes=increment.notes
        )
    return manifest_table.read()


def load_new_files(
    warehouse: Warehouse,
    landing: Folder,
    loaded_at: datetime,
    source_label: str = SOURCE_LABEL,
    listing: DataFrame | None = None,
) -> DataFrame:
    """Append the records of landed files that are not yet in bronze, and signal the load.

    The load is idempotent: files already loaded are skipped without being opened. Pass ``listing`` to avoid listing
    the landing area again. Returns each file's ``outcome`` (skipped, rejected or loaded), ``rows_loaded`` in this run
    and total ``bronze_rows``. Loaded and rejected files are recorded in the file log.
    """
    with warehouse.exclusive("bronze"):
        files_df = (list_files(landing) if listing is None else listing).select(
            "filename", "path", "size_bytes"
        )
        loaded_counts_df = (
            loaded_files(warehouse)
            .groupBy("filename")
            .agg(F.sum("bronze_rows").alias("held"))
        )
        files_df = materialize(files_df.join(loaded_counts_df, "filename", "left"))
        new_files_df = read_files(landing, files_df.filter("held IS NULL")).select(
            "filename", "content"
        )
        with materialized(
            warehouse.spark, parse_file_records(new_files_df)
        ) as parsed_df:
            warehouse.table(BRONZE).append(
                bronze_rows(parsed_df, loaded_at, source_label)
            )
            outcomes_df = warehouse.table(FILE_LOG).append(
                build_file_log(parsed_df, loaded_at)
            )
        signal_load(warehouse)
    skipped_df = files_df.filter("held IS NOT NULL").selectExpr(
        "filename", "'skipped'", "0L", "held"
    )
    return outcomes_df.selectExpr(
        "filename", "outcome", "rows_loaded", "rows_loaded AS bronze_rows"
    ).union(skipped_df)


def signal_load(warehouse: Warehouse) -> None:
    """Write a marker file notifying downstream jobs of a new bronze version. Each version is signalled only once."""
    version = warehouse.table(BRONZE).version.number
    (warehouse.folder / LOAD_SIGNALS).create_json(
        f"{version:010d}.json", {"bronze_version": version}
    )


def ingest(
    warehouse: Warehouse,
    source: PageSource,
    landing: Folder,
    loaded_at: datetime,
    pagination: Paging = DEFAULT_PAGINATION,
) -> DataFrame:
    """Run the daily ingestion (`extract`, then `load_new_files`) and return the load report."""
    return load_new_files(
        warehouse,
        landing,
        loaded_at,
        listing=extract(warehouse, source, landing, pagination),
    )
