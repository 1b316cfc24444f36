"""Fuzzy matching of texts to a list of names by edit distance, without a cross join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, length, levenshtein


def fuzzy_match_names(
    texts_df: DataFrame, names_df: DataFrame, keys: Sequence[str], max_edits: int
) -> DataFrame:
    """Match each ``text`` to every ``name`` with the same ``keys`` within ``max_edits``, adding the distance as ``edits``.

    Each name is split into ``max_edits + 1`` segments, so at least one appears unchanged in a matching text,
    shifted by at most ``max_edits``. Levenshtein distance is computed only for pairs that share such a segment.
    """
    num_segments = max_edits + 1
    start, end = (
        f"(_length * ({index}) div {num_segments})" for index in ("_part", "_part + 1")
    )
    segment_index = explode(expr(f"sequence(0, {max_edits})"))
    name_segments_df = (
        names_df.withColumn("_length", length("name"))
        .withColumn("_part", segment_index)
        .withColumn("_piece", expr(f"substr(name, {start} + 1, {end} - {start})"))
    )
    text_segments_df = (
        texts_df.withColumn(
            "_length",
            explode(
                expr(f"sequence(len(text) - {max_edits}, len(text) + {max_edits})")
            ),
        )
        .withColumn("_part", segment_index)
        .withColumn("_shift", explode(expr(f"sequence(-{max_edits}, {max_edits})")))
        .filter(f"{start} + _shift >= 0")
        .withColumn(
            "_piece", expr(f"substr(text, {start} + _shift + 1, {end} - {start})")
        )
    )
    return (
        text_segments_df.join(name_segments_df, [*keys, "_length", "_part", "_piece"])
        .select(
            *texts_df.columns,
            "name",
            levenshtein("text", "name", max_edits).alias("edits"),
        )
        .filter("edits >= 0")
        .distinct()
    )
