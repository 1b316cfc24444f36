"""Small input splits for tables of JSON or other highly compressible text.

Such text compresses 10x in Parquet, so Spark's default 128 MB split gives a single task over 1 GB to sort.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

_SPLIT_SIZE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 16 * 1024**2,
    "spark.sql.files.openCostInBytes": 1024**2,
}


def _parse_bytes(size: str) -> int:
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _split_size_overrides(session_conf: Mapping[str, str]) -> dict[str, str]:
    return {
        key: str(limit)
        for key, limit in _SPLIT_SIZE_LIMITS.items()
        if key not in session_conf or _parse_bytes(session_conf[key]) > limit
    }


@lru_cache(maxsize=8)
def _clone_session(
    spark: SparkSession, settings: frozenset[tuple[str, str]]
) -> SparkSession:
    cloned_session = spark.newSession()
    for key, value in settings - cloned_session.conf.getAll.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def read_with_small_splits(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Read files with ``read_fn`` using small input splits, and return a DataFrame bound to ``spark``.

    Spark takes the split size from the session that opened the files and has no reader option for it. A cloned
    session therefore opens them and exposes them as a global temp view, leaving the settings of ``spark`` unchanged.
    """
    session_conf = spark.conf.getAll
    view_name = f"civicmill_{uuid.uuid4().hex}"
    read_fn(
        _clone_session(
            spark,
            frozenset((session_conf | _split_size_overrides(session_conf)).items()),
        )
    ).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Use small input splits for the duration of a ``with`` block, for catalog tables and streaming sources."""
    session_conf = spark.conf.getAll
    with ExitStack() as stack:
        for key, value in _split_size_overrides(session_conf).items():
            if key in session_conf:
                stack.callback(spark.conf.set, key, session_conf[key])
            else:
                stack.callback(spark.conf.unset, key)
            spark.conf.set(key, value)
        yield
