"""Distributed listing, reading and writing of whole files.

Spark's file sources hold the full listing on the driver, skip zero-length files, generate their
own output filenames and can't use a join to prune files before opening them.
"""

from __future__ import annotations

import math
import posixpath
import re
import uuid
from collections.abc import Iterator
from functools import cache, partial
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_validate_utf8

from civicmill.runtime.folders import Folder
from civicmill.runtime.scratch import materialize

Batches = Iterator[pa.RecordBatch]

BYTES_PER_TASK = 128 * 1024**2
# Opening a file takes about as long as reading this many bytes.
_OPEN_COST_BYTES = 64 * 1024

_ENTRY_SCHEMA = (
    "path string, is_folder boolean, size_bytes bigint, modified_at timestamp_ntz"
)
_ENTRY_FIELDS = {
    "path": pa.string(),
    "is_folder": pa.bool_(),
    "size_bytes": pa.int64(),
    "modified_at": pa.timestamp("us"),
}
_SHALLOW_LEVELS = 2
_BATCH_ENTRIES = 10_000
_BATCH_BYTES = 16 * 1024 * 1024

# Filenames are percent-encoded on disk because Hadoop can't open names with a colon and treats some others as hidden.
# The padding decodes to an empty string. It prefixes unsafe names and splits long ones into path segments.
_PATH_PADDING = "%-"
_MAX_NAME_LENGTH = 200
_PATH_PARTS_PATTERN = re.compile(
    r"((?:[A-Za-z0-9][A-Za-z0-9_-]{0,199}/)*)(.*)", re.DOTALL
)
_SAFE_BASENAME_PATTERN = re.compile(r"[A-Za-z0-9].{0,190}\.[a-z]{1,8}")


def encode_filename(filename: str) -> str:
    """Encode an arbitrary filename as a collision-free relative path that can't escape its folder."""
    prefix, basename = _PATH_PARTS_PATTERN.fullmatch(filename).groups()
    basename = quote(basename, safe="")
    if _SAFE_BASENAME_PATTERN.fullmatch(basename):
        return prefix + basename
    segments = (
        basename[start : start + _MAX_NAME_LENGTH]
        for start in range(0, len(basename) + 1, _MAX_NAME_LENGTH)
    )
    return (
        prefix
        + _PATH_PADDING
        + f"{_PATH_PADDING}/{_PATH_PADDING}".join(segments)
        + _PATH_PADDING
    )


def decode_filename_sql(path: str) -> str:
    """Return SQL that reverses `encode_filename`. Unencoded names written by other tools are left unchanged."""
    encoded = f"replace(regexp_replace({path}, '{_PATH_PADDING}/?', ''), '+', '%2B')"
    return f"coalesce(try_url_decode({encoded}), {path})"


def _get_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def _expand_folders(uri: str, recursive: bool, batches: Batches) -> Batches:
    filesystem, root = _get_filesystem(uri)
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"])).cast(pa.schema(_ENTRY_FIELDS))
        for path in batch.filter(batch["is_folder"])["path"].to_pylist():
            selector = fs.FileSelector(
                posixpath.join(root, path), allow_not_found=True, recursive=recursive
            )
            for infos in batched(filesystem.get_file_info(selector), _BATCH_ENTRIES):
                rows = [
                    (
                        posixpath.relpath(info.path, root),
                        not info.is_file,
                        info.size,
                        info.mtime,
                    )
                    for info in infos
                ]
                yield pa.record_batch(
                    list(zip(*rows, strict=True)), schema=pa.schema(_ENTRY_FIELDS)
                )


def _read_contents(uri: str, batches: Batches) -> Batches:
    filesystem, root = _get_filesystem(uri)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, path in enumerate(batch["path"].to_pylist(), start=1):
            with filesystem.open_input_stream(
                f"{root}/{path}", compression=None
            ) as stream:
                contents.append(stream.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                yield batch[end - len(contents) : end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def _write_contents(uri: str, batches: Batches) -> Batches:
    filesystem, root = _get_filesystem(uri)
    ensure_dir = cache(filesystem.create_dir)
    for batch in batches:
        paths = [
            encode_filename(filename) for filename in batch["filename"].to_pylist()
        ]
        for path, content in zip(paths, batch["content"], strict=True):
            target_path = f"{root}/{path}"
            temp_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}"
            ensure_dir(posixpath.dirname(target_path))
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content.as_buffer())
            filesystem.move(temp_path, target_path)
        sizes = pc.binary_length(batch["content"]).cast(pa.int64())
        yield pa.record_batch(
            {"filename": batch["filename"], "path": paths, "size_bytes": sizes}
        )


def list_files(folder: Folder) -> DataFrame:
    """List the ``filename``, ``path``, ``size_bytes`` and ``modified_at`` (UTC) of all non-hidden files.

    The top levels are expanded breadth-first so that the folders at each level are listed in parallel.
    """
    spark = folder.spark
    entries = spark.sql(
        "SELECT '' AS path, true AS is_folder, 0L AS size_bytes, NULL::timestamp_ntz AS modified_at"
    )
    for level in range(_SHALLOW_LEVELS + 1):
        if level:
            entries = entries.repartition(spark.sparkContext.defaultParallelism, "path")
        entries = entries.mapInArrow(
            partial(_expand_folders, folder.uri, level == _SHALLOW_LEVELS),
            _ENTRY_SCHEMA,
        )
    return entries.filter("NOT is_folder AND path NOT RLIKE '(^|/)[._]'").selectExpr(
        f"{decode_filename_sql('path')} AS filename",
        "path",
        "size_bytes",
        "modified_at",
    )


def read_files(
    folder: Folder, files: DataFrame, bytes_per_task: int = BYTES_PER_TASK
) -> DataFrame:
    """Add ``content`` (null if not valid UTF-8) to rows from `list_files`. The task count scales with total size."""
    cost_bytes = files.agg(F.sum(col("size_bytes") + _OPEN_COST_BYTES)).first()[0] or 0
    num_tasks = max(
        folder.spark.sparkContext.defaultParallelism,
        math.ceil(cost_bytes / bytes_per_task),
    )
    schema = files.withColumn("content", lit(b"")).schema
    contents = files.repartition(num_tasks, "path").mapInArrow(
        partial(_read_contents, folder.uri), schema.toNullable()
    )
    return contents.withColumn(
        "content", try_validate_utf8(col("content").cast("string"))
    )


def write_files(folder: Folder, files: DataFrame) -> DataFrame:
    """Write each row's ``content`` to its ``filename``, and return ``filename``, ``path`` and ``size_bytes``.

    Each file is written atomically, and task retries are idempotent.
    """
    schema = "filename string, path string, size_bytes bigint"
    return materialize(
        files.select("filename", "content").mapInArrow(
            partial(_write_contents, folder.uri), schema
        )
    )
