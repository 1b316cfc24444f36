"""Row-position bitmaps: select Parquet rows by a few columns, then retrieve the full rows without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# Size of a Spark bitmap, which holds one bit per row of a block.
BITMAP_BYTES = 4096

_BLOCK_COLUMNS = ["_file", "_block"]
_POSITION_COLUMNS = [*_BLOCK_COLUMNS, "_bit"]


def with_row_positions(scan_df: DataFrame) -> DataFrame:
    """Add each row's file, block and bit position to a Parquet scan, unless they were added at read time."""
    if {*_POSITION_COLUMNS} <= {*scan_df.columns}:
        return scan_df
    rows_per_block = 8 * BITMAP_BYTES
    position_exprs = (
        f"_metadata.row_index DIV {rows_per_block} AS _block",
        f"_metadata.row_index % {rows_per_block} AS _bit",
    )
    return scan_df.selectExpr("*", "_metadata.file_path AS _file", *position_exprs)


def build_row_bitmaps(df: DataFrame, label_expr: str) -> DataFrame:
    """Build one bitmap per block for rows selected from `with_row_positions`, with their SQL ``label_expr`` as ``labels``."""
    partial_df = df.groupBy(*_BLOCK_COLUMNS, expr(f"{label_expr} AS _label")).agg(
        expr("bitmap_construct_agg(_bit) AS _marks")
    )
    return partial_df.groupBy(*_BLOCK_COLUMNS).agg(
        expr("bitmap_or_agg(_marks) AS _marks"), expr("array_agg(_label) AS labels")
    )


def split_by_bitmaps(
    scan_df: DataFrame, bitmaps_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a Parquet scan into the rows set by `build_row_bitmaps` and the rest. The bitmaps are broadcast."""
    # Spark copies a whole binary value for each row that accesses it, but reads an array in place.
    word_expr = "bigint(conv(hex(substr(_marks, start, 8)), 16, -10))"
    words_df = bitmaps_df.selectExpr(
        *_BLOCK_COLUMNS,
        f"transform(sequence(1, {BITMAP_BYTES}, 8), start -> {word_expr}) AS _words",
    )
    # Words are big-endian: the first of the eight bytes is the most significant.
    is_bit_set = expr("bit_get(_words[int(_bit DIV 64)], int(_bit % 64) ^ 56) <=> 1")
    joined_df = with_row_positions(scan_df).join(
        broadcast(words_df), _BLOCK_COLUMNS, "left"
    )
    columns = [column for column in scan_df.columns if column not in _POSITION_COLUMNS]
    return joined_df.filter(is_bit_set).select(columns), joined_df.filter(
        ~is_bit_set
    ).select(columns)
