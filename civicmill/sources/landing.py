"""The landing area: one JSON array file per page, in one folder per day."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from civicmill.functions.temporal import day_of, parse_timestamp, timestamp_literal
from civicmill.functions.text import literal
from civicmill.operators.unpack import with_array_elements
from civicmill.runtime.folders import Folder
from civicmill.runtime.scratch import materialize
from civicmill.sources.files import list_files, write_files
from civicmill.sources.paged import PAGE_KEY

PREFIX = "source"
SOURCE_LABEL = "S3"

_DAY_FOLDER_PATTERN = rf"\A{PREFIX}/(\d{{4}}-\d\d-\d\d)/"
_PAGE_SUFFIX_PATTERN = r"_run(-?\d{19})_page(-?\d{19})\.json\z"
_SIGN_BIT = "shiftleft(1L, 63)"


def _encode_sortable_bigint(expr: str) -> str:
    """Return SQL that encodes a bigint as a string whose lexicographic order matches numeric order."""
    return f"concat(if({expr} < 0, '-', ''), lpad(cast({expr} & ~{_SIGN_BIT} AS string), 19, '0'))"


def _decode_sortable_bigint(expr: str) -> str:
    return f"(try_cast(right({expr}, 19) AS bigint) | if(startswith({expr}, '-'), {_SIGN_BIT}, 0))"


def with_page_filenames(pages: DataFrame) -> DataFrame:
    """Add a ``filename`` column, which is null unless the page's ``result`` is ok.

    Staging deduplicates by keeping the greatest filename, so names sort by received time, then run, then offset.
    """
    filename_sql = f"""concat(
        '{PREFIX}/', cast({day_of("received_at")} AS string), '/',
        format_string('%02d%02d', hour(received_at), minute(received_at)),
        lpad(cast(extract(SECOND FROM received_at) AS string), 9, '0'),
        '_run', {_encode_sortable_bigint("run_id")}, '_page', {_encode_sortable_bigint("page_offset")}, '.json')"""
    return pages.withColumn(
        "filename", F.expr(f"if(result = 'ok', {filename_sql}, NULL)")
    )


def with_filename_metadata(files: DataFrame) -> DataFrame:
    """Add ``landed_day``, ``run_id`` and ``page_offset`` parsed from ``filename``, or null where it doesn't match."""
    day_sql = day_of(
        parse_timestamp(f"regexp_extract(filename, r'{_DAY_FOLDER_PATTERN}', 1)")
    )
    key_columns = {
        column: F.expr(
            _decode_sortable_bigint(
                f"regexp_extract(filename, r'{_PAGE_SUFFIX_PATTERN}', {group})"
            )
        )
        for group, column in enumerate(PAGE_KEY, start=1)
    }
    return files.withColumns({"landed_day": F.expr(day_sql), **key_columns})


def land_pages(landing: Folder, pages: DataFrame) -> DataFrame:
    """Write the raw body of each page that has a filename, skipping pages already landed by an interrupted run.

    Returns the ``filename``, ``path`` and ``size_bytes`` of all files in the landing area after the write.
    """
    pending_pages = pages.filter("filename IS NOT NULL").withColumnRenamed(
        "body", "content"
    )
    if not landing.exists():
        return write_files(landing, pending_pages)
    existing_files = materialize(list_files(landing).drop("modified_at"))
    new_pages = pending_pages.join(
        with_filename_metadata(existing_files).select(PAGE_KEY), PAGE_KEY, "left_anti"
    )
    return existing_files.union(write_files(landing, new_pages))


def parse_file_records(files: DataFrame) -> DataFrame:
    """Replace ``content`` with a ``records`` array, which is null unless the file is a single valid JSON array."""
    return with_array_elements(files, "content", "records")


def extract_page_records(pages: DataFrame) -> DataFrame:
    """Explode successful pages into one ``raw_data`` row per record, keeping the page key."""
    files = pages.filter("result = 'ok'").selectExpr(*PAGE_KEY, "body AS content")
    return parse_file_records(files).selectExpr(
        *PAGE_KEY, "explode(records) AS raw_data"
    )


def bronze_rows(
    parsed_files: DataFrame, loaded_at: datetime, source_label: str = SOURCE_LABEL
) -> DataFrame:
    """Explode the output of `parse_file_records` into bronze rows with lineage columns, keeping duplicates."""
    return parsed_files.selectExpr(
        "filename", "posexplode(records) AS (record_index, raw_data)"
    ).selectExpr(
        "raw_data",
        "filename",
        f"{timestamp_literal(loaded_at)} AS extracted_at",
        f"{literal(source_label)} AS source_relation",
        "record_index",
    )


def build_file_log(parsed_files: DataFrame, loaded_at: datetime) -> DataFrame:
    """Return the outcome (loaded or rejected) and row count of each file from `parse_file_records`."""
    return parsed_files.selectExpr(
        "filename",
        "if(records IS NULL, 'rejected', 'loaded') AS outcome",
        "cast(coalesce(array_size(records), 0) AS bigint) AS rows_loaded",
        f"{timestamp_literal(loaded_at)} AS extracted_at",
    )


def build_file_inventory(files: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return each landed file's size, checksum and landing date, and whether it has been loaded into bronze."""
    file_metadata = with_filename_metadata(files).selectExpr(
        "filename",
        "modified_at",
        "cast(octet_length(content) AS bigint) AS size_bytes",
        "md5(content) AS content_md5",
        "landed_day",
    )
    loaded_files = (
        bronze.select("filename").distinct().withColumn("is_loaded", lit(True))
    )
    return file_metadata.join(loaded_files, "filename", "left").fillna(
        {"is_loaded": False}
    )
