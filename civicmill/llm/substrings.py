"""Substring deduplication: remove long passages that also occur in a document with a smaller id.

Comparing every window of every document would shuffle one row per word. Instead, recompression anchors each window to
a high-level symbol inside it, and consecutive windows with the same anchor are shuffled as one row, called a segment.

1. Anchors that occur in only one document are pruned along with their windows. This eliminates most of a corpus.
2. A segment that occurs in full in an earlier document is marked as a duplicate as a whole.
3. Individual windows are compared only when different segments share an anchor, such as at the ends of a duplicate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    inline,
    lag,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from civicmill.llm.frames import nest_columns, stored_steps, unnest_columns
from civicmill.llm.recompression import compute_window_anchors
from civicmill.llm.words import (
    TokenizedTexts,
    iter_chunk_slices,
    get_segment_indices,
    make_struct_array,
    compute_rolling_hashes,
)
from civicmill.operators.joins import with_group_totals
from civicmill.runtime.scratch import Materializer, materialize

WINDOW_WORDS = 50

# Anchors depend only on their own window, so parsing in overlapping blocks of this many windows is exact at any length.
BLOCK_WINDOWS = 2**16

# Rows with the same id are distinguished by a hash of their text.
_DOCUMENT_KEY = ["doc_id", "variant"]
_SEGMENT_SCHEMA = (
    "doc_id long, variant long, start int, windows int, symbol long, fingerprint long"
)


def _build_segment_batch(
    batch: pa.RecordBatch,
    text: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray,
    anchors: np.ndarray,
    fingerprints: np.ndarray,
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: batch[name].take(text) for name in _DOCUMENT_KEY}
        | {"start": starts.astype(np.int32), "windows": window_counts.astype(np.int32)}
        | {"symbol": anchors.view(np.int64), "fingerprint": fingerprints.view(np.int64)}
    )


def _find_segments(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit a segment per maximal run of windows with the same anchor, fingerprinted by the sum of its window hashes."""
    for batch in (
        full_batch[chunk]
        for full_batch in batches
        for chunk in iter_chunk_slices(full_batch["text"])
    ):
        words = TokenizedTexts(batch["text"])
        text_indices, starts = words.windows(width)
        if not len(starts):
            continue
        word_hashes = words.fingerprints()
        blocks = (
            word_hashes[offset : offset + BLOCK_WINDOWS + width - 1]
            for offset in range(0, len(word_hashes), BLOCK_WINDOWS)
        )
        anchors = np.concatenate(
            [compute_window_anchors(block, width) for block in blocks]
        )[starts]
        run_starts = np.flatnonzero(
            np.concatenate(
                [
                    [True],
                    (anchors[1:] != anchors[:-1])
                    | (text_indices[1:] != text_indices[:-1]),
                ]
            )
        )
        fingerprints = np.add.reduceat(
            compute_rolling_hashes(word_hashes, width)[starts], run_starts
        )
        text_indices = text_indices[run_starts]
        window_counts = np.diff(run_starts, append=len(starts))
        yield _build_segment_batch(
            batch,
            text_indices,
            starts[run_starts] - words.offsets[text_indices],
            window_counts,
            anchors[run_starts],
            fingerprints,
        )


def _split_segments(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode each document's candidate segments (the ``doubtful`` column) into single-window segments."""
    for batch in (
        full_batch[chunk]
        for full_batch in batches
        for chunk in iter_chunk_slices(full_batch["text"])
    ):
        words = TokenizedTexts(batch["text"])
        starts, window_counts, anchors = (
            field.to_numpy() for field in batch["doubtful"].flatten().flatten()
        )
        segment_indices, window_offsets = get_segment_indices(window_counts)
        text_indices = get_segment_indices(
            pc.list_value_length(batch["doubtful"]).to_numpy()
        )[0][segment_indices]
        starts = starts[segment_indices] + window_offsets
        fingerprints = compute_rolling_hashes(words.fingerprints(), width)[
            words.offsets[text_indices] + starts
        ]
        yield _build_segment_batch(
            batch,
            text_indices,
            starts,
            np.ones_like(starts),
            anchors[segment_indices],
            fingerprints,
        )


def _hash_join_to_texts(
    texts: DataFrame, matches: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join matches to their texts. Matches grow with the corpus, and a shuffle hash join avoids sorting the texts."""
    return texts.join(matches.hint("shuffle_hash"), _DOCUMENT_KEY, how)


def _add_doc_id_bounds(
    segments: DataFrame, having: str, materializer: Materializer
) -> DataFrame:
    """Add the minimum and maximum id of the documents containing each segment."""
    id_bounds = [
        F.min("doc_id").alias("first_holder"),
        F.max("doc_id").alias("last_holder"),
    ]
    return with_group_totals(
        segments,
        ["symbol", "fingerprint"],
        ["doc_id", "start"],
        id_bounds,
        having,
        materializer,
    )


def _find_duplicate_segments(
    texts: DataFrame, width: int, materializer: Materializer
) -> DataFrame:
    """Return the segments in which every window also occurs in a document with a smaller id."""
    segments = materializer(
        texts.mapInArrow(partial(_find_segments, width), _SEGMENT_SCHEMA)
    )
    anchor_flags = [
        (F.min("doc_id") < F.max("doc_id")).alias("shared"),
        (F.min("fingerprint") < F.max("fingerprint")).alias("varies"),
    ]
    shared_df = materializer(
        with_group_totals(
            segments,
            ["symbol"],
            ["doc_id", "start"],
            anchor_flags,
            "shared",
            materializer,
        )
    )
    id_bounds_df = materializer(_add_doc_id_bounds(shared_df, "true", materializer))

    # Only the first document containing a segment needs checking, since later copies cannot be a first occurrence.
    candidates = (
        id_bounds_df.filter("varies AND doc_id = first_holder")
        .groupBy(*_DOCUMENT_KEY)
        .agg(collect_set(struct("start", "windows", "symbol")).alias("doubtful"))
    )
    windows = materializer(
        _hash_join_to_texts(texts, candidates).mapInArrow(
            partial(_split_segments, width), _SEGMENT_SCHEMA
        )
    )
    verified_df = _add_doc_id_bounds(
        windows, "first_holder < last_holder", materializer
    )
    return id_bounds_df.unionByName(verified_df, allowMissingColumns=True).filter(
        "doc_id > first_holder"
    )


def _merge_spans(segments: DataFrame, width: int) -> DataFrame:
    """Merge each document's segments into sorted, disjoint, half-open word ``spans``."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start")
    ranges = segments.select(
        *_DOCUMENT_KEY,
        "start",
        (col("start") + col("windows") + (width - 1)).alias("end"),
    )
    gaps = ranges.withColumn("after_gap", col("start") > lag("end").over(doc_window))
    numbered_df = gaps.withColumn("span", count_if("after_gap").over(doc_window))
    spans = numbered_df.groupBy(*_DOCUMENT_KEY, "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy(*_DOCUMENT_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> tuple[bytes, int]:
    """Remove the words in ``spans`` and their trailing whitespace. Return the result and the original word count."""
    byte_values = np.frombuffer(b" " + text, np.uint8)
    is_space = (byte_values == 32) | (byte_values - 9 <= 4)
    is_word_start = is_space[:-1] > is_space[1:]
    if not spans:
        return text, np.count_nonzero(is_word_start)
    word_starts = np.append(np.flatnonzero(is_word_start), len(text))
    boundaries = [
        0,
        *(word_starts[span[key]] for span in spans for key in ("start", "end")),
        len(text),
    ]
    deduped_text = b"".join(
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
    return deduped_text.rstrip() if boundaries[-2] == len(text) else deduped_text, len(
        word_starts
    ) - 1


def _remove_spans_from_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, spans in batches:
        for chunk in iter_chunk_slices(texts):
            raw_texts = texts[chunk].fill_null("").cast(pa.binary()).to_pylist()
            deduped_texts, n_words = zip(
                *map(_remove_spans, raw_texts, spans[chunk].to_pylist()), strict=True
            )
            yield make_struct_array(
                kept=pa.array(deduped_texts, pa.binary()),
                n_words=pa.array(n_words, pa.int64()),
            )


def remove_duplicate_substrings(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every window of ``window_words`` consecutive words that also occurs in a document with a smaller id.

    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans``, the half-open ranges of word indices.
    Windows are matched against the original input, and words are not normalized. The remaining text keeps its
    whitespace. There are no false negatives; a false positive needs both an anchor and a 64-bit fingerprint to collide.

    Ids must be integers. Duplicates within one text, or between rows with the same id, are ignored, and every input
    row produces one output row. Rows with a null id are excluded from matching. A null text stays null, with a word
    count of 0, and a text shorter than one window is unchanged.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    keyed_df = nest_columns(
        documents, doc_id=col(id_column).cast("long"), variant=xxhash64(text_column)
    )
    text = col("row")[text_column]
    texts = keyed_df.select(*_DOCUMENT_KEY, text.alias("text")).dropna()
    with stored_steps(documents.sparkSession) as materializer:
        spans = materialize(
            _merge_spans(
                _find_duplicate_segments(texts, window_words, materializer),
                window_words,
            )
        )

    joined_df = _hash_join_to_texts(keyed_df, spans, "left").withColumn(
        "spans", coalesce("spans", array())
    )
    deduped_df = joined_df.select(
        "*",
        inline(
            array(
                arrow_udf(_remove_spans_from_batches, "kept binary, n_words long")(
                    text, "spans"
                )
            )
        ),
    )
    return unnest_columns(
        deduped_df,
        "n_words",
        n_removed=aggregate(
            "spans",
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        removed_spans=col("spans"),
        **{text_column: when(text.isNotNull(), col("kept").cast("string"))},
    )
