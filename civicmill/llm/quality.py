"""Quality filters with thresholds derived from the corpus, separately for each language and source.

What is unusual for news in one language is normal for a forum in another, so no signal has a fixed cutoff. Each group's
quartiles are estimated from a sketch, and documents far outside them are dropped as outliers. Unlike trimming a fixed
percentile from each tail, this removes nothing from a clean source.

A sketch is a histogram with logarithmic buckets, as in DDSketch. Quantile estimates are within `RELATIVE_ACCURACY` of
the true values, sketches merge by adding counts, and neither depends on row order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    create_map,
    explode,
    greatest,
    inline,
    lit,
    log,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from civicmill.llm.frames import nest_columns, unnest_columns
from civicmill.llm.signals import COUNT_FIELDS, text_counts
from civicmill.operators.joins import join_lookup
from civicmill.runtime.scratch import materialize

GROUP_COLUMNS = ("lang", "source")

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

RELATIVE_ACCURACY = 0.01
IQR_MULTIPLIER = 6.0
MIN_GROUP_SIZE = 100

_BUCKET_RATIO = (1 + RELATIVE_ACCURACY) / (1 - RELATIVE_ACCURACY)
# Smaller values, including 0, are clamped to the lowest bucket.
_MIN_SKETCH_VALUE = 1e-4
_QUARTILES = {"lower_quartile": 0.25, "median": 0.5, "upper_quartile": 0.75}


@dataclass(frozen=True)
class Signal:
    """A quality signal, defined as the ratio of two text counts: ``part`` / ``whole``.

    Many signals are 0 for most documents, so ``least_spread`` sets a floor on the interquartile range (IQR). This
    keeps a single symbol or heading from making a document an outlier. For the same reason, ``padding`` is added
    to the denominator as a smoothing term, which matters only in short texts.
    """

    name: str
    part: str
    whole: str
    least_spread: float
    padding: int = 0
    low_is_bad: bool = False

    @property
    def value(self) -> Column:
        return try_divide(self.part, col(self.whole) + self.padding)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.5, low_is_bad=True),
    Signal("symbols", "n_symbols", "word_chars", 0.01, padding=50),
    Signal("repeated_lines", "n_dup_lines", "n_lines", 0.07, padding=3),
    Signal("capitals", "n_upper_words", "n_words", 0.05, padding=10),
    Signal("letterless_words", "n_letterless_words", "n_words", 0.04, padding=10),
    Signal("doubled_words", "n_doubled_words", "n_words", 0.05, padding=10),
)


def _scope_key(group_columns: Sequence[str]) -> Column:
    return array(*(col(name).cast("string") for name in group_columns)).cast(
        "array<string>"
    )


def compute_document_metrics(
    documents: DataFrame,
    group_columns: Sequence[str] = GROUP_COLUMNS,
    text_column: str = "text",
) -> DataFrame:
    """Nest each document in ``row`` and add its ``scope`` (group key), text counts and ``base_failed`` flag."""
    nested_df = nest_columns(
        documents, scope=_scope_key(group_columns), counts=text_counts(text_column)
    )
    counts_df = nested_df.select("row", "scope", inline(array("counts")))
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    return counts_df.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )


def sketch(metrics_df: DataFrame, signals: Sequence[Signal] = SIGNALS) -> DataFrame:
    """Count the ``documents`` that pass the base rules per ``scope``, ``signal`` and ``bucket``."""
    signal_values = create_map(
        *(column for signal in signals for column in (lit(signal.name), signal.value))
    )
    values_df = metrics_df.filter("NOT base_failed").select(
        "scope", explode(signal_values).alias("signal", "value")
    )
    bucket = ceil(
        log(greatest("value", lit(_MIN_SKETCH_VALUE))) / math.log(_BUCKET_RATIO)
    )
    return values_df.groupBy("scope", "signal", bucket.alias("bucket")).agg(
        count("*").alias("documents")
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge a union of sketches into one per scope and signal, equivalent to sketching all their documents at once."""
    return sketches.groupBy("scope", "signal", "bucket").agg(
        F.sum("documents").alias("documents")
    )


def estimate_quartiles(sketches: DataFrame) -> DataFrame:
    """Estimate the three quartiles and count the ``documents`` per ``scope`` and ``signal``.

    The result also includes a rollup for every scope prefix: each language, and the whole corpus.
    """
    prefixes = transform(
        sequence(lit(0), size("scope")), lambda length: F.slice("scope", 1, length)
    )
    rollup_df = merge_sketches(sketches.withColumn("scope", explode(prefixes)))
    sketch_window = Window.partitionBy("scope", "signal")
    cdf = F.sum("documents").over(sketch_window.orderBy("bucket")) / F.sum(
        "documents"
    ).over(sketch_window)
    bucket_value = 2 * F.pow(lit(_BUCKET_RATIO), "bucket") / (_BUCKET_RATIO + 1)
    quartiles = (
        F.min(when(col("reached") >= q, bucket_value)).alias(name)
        for name, q in _QUARTILES.items()
    )
    cumulative_df = rollup_df.withColumn("reached", cdf)
    return cumulative_df.groupBy("scope", "signal").agg(
        *quartiles, F.sum("documents").alias("documents")
    )


def compute_thresholds(
    sketches: DataFrame,
    signals: Sequence[Signal] = SIGNALS,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Compute ``limits`` per ``scope``: each signal's ``low`` and ``high``, ``iqr_multiplier`` IQRs past its quartiles.

    Scopes with fewer than ``min_group_size`` documents are omitted, except for the corpus-wide scope.
    """

    def build_bounds(signal: Signal) -> Column:
        margin = iqr_multiplier * greatest(
            col("upper_quartile") - col("lower_quartile"), lit(signal.least_spread)
        )
        low = col("lower_quartile") - margin if signal.low_is_bad else lit(0.0)
        bounds = struct(
            low.alias("low"), (col("upper_quartile") + margin).alias("high")
        )
        return F.max(when(col("signal") == signal.name, bounds)).alias(signal.name)

    eligible_df = estimate_quartiles(sketches).filter(
        (col("documents") >= min_group_size) | (size("scope") == 0)
    )
    return eligible_df.groupBy("scope").agg(
        struct(*map(build_bounds, signals)).alias("limits")
    )


def _join_most_specific_thresholds(
    metrics_df: DataFrame, thresholds: DataFrame, depth: int
) -> DataFrame:
    """Join each row to its scope's thresholds, falling back to the longest scope prefix that has any."""
    for length in range(depth + 1):
        level_df = thresholds.filter(size("scope") == length).toDF(
            "prefix", f"limits_{length}"
        )
        metrics_df = join_lookup(
            metrics_df.withColumn("prefix", F.slice("scope", 1, length)),
            level_df,
            "prefix",
            spread=COUNT_FIELDS,
        )
    return metrics_df.withColumn(
        "limits", coalesce(*(f"limits_{length}" for length in range(depth, -1, -1)))
    )


def apply_thresholds(
    metrics_df: DataFrame,
    thresholds: DataFrame,
    depth: int,
    signals: Sequence[Signal] = SIGNALS,
) -> DataFrame:
    """Add each document's ``outliers`` (the names of its out-of-range signals) and its ``kept`` flag."""

    def flag_outlier(signal: Signal) -> Column:
        bounds = col("limits")[signal.name]
        return when(~signal.value.between(bounds["low"], bounds["high"]), signal.name)

    evaluated_df = _join_most_specific_thresholds(
        metrics_df, materialize(thresholds), depth
    )
    evaluated_df = evaluated_df.withColumn(
        "outliers", array_compact(array(*map(flag_outlier, signals)))
    )
    return evaluated_df.withColumn(
        "kept", ~col("base_failed") & (size("outliers") == 0)
    )


def evaluate_quality(
    documents: DataFrame,
    group_columns: Sequence[str] = GROUP_COLUMNS,
    signals: Sequence[Signal] = SIGNALS,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
    earlier_sketches: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, text counts, ``base_failed``, ``outliers`` and ``kept`` for each input row.

    A document fails the base rules if it has fewer than 20 words, or over 30% of its words are in repeated windows.
    Thresholds are computed from the remaining documents, plus ``earlier_sketches`` from `sketch`, if given. Groups
    smaller than ``min_group_size`` fall back to the thresholds of their language, or of the corpus.

    Texts are read once and only bucket counts are shuffled, so skew towards one source costs nothing extra. A null
    or empty text has no words and fails. A null language or source forms its own group. Thresholds are inclusive.
    Duplicate rows are each counted and returned, and empty input produces empty output.
    """
    id_struct = struct(col("row")[id_column].alias(id_column))
    metrics_df = materialize(
        compute_document_metrics(documents, group_columns, text_column).withColumn(
            "row", id_struct
        )
    )
    sketches = sketch(metrics_df, signals)
    if earlier_sketches is not None:
        sketches = sketches.unionByName(earlier_sketches)
    evaluated_df = apply_thresholds(
        metrics_df,
        compute_thresholds(sketches, signals, iqr_multiplier, min_group_size),
        len(group_columns),
        signals,
    )
    return unnest_columns(
        evaluated_df, *COUNT_FIELDS, "base_failed", "outliers", "kept"
    )


def filter_by_quality(
    documents: DataFrame,
    group_columns: Sequence[str] = GROUP_COLUMNS,
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that pass `evaluate_quality`, unchanged.

    Metrics are computed twice because that is cheaper than materializing a second copy of the corpus.
    """
    metrics_df = compute_document_metrics(documents, group_columns, text_column)
    return unnest_columns(
        apply_thresholds(
            metrics_df, compute_thresholds(sketch(metrics_df)), len(group_columns)
        ).filter("kept")
    )
