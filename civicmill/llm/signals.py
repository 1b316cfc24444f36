"""Text counts for quality filtering, computed over whole texts in one pass without a shuffle."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from civicmill.llm.words import (
    TokenizedTexts,
    chunked_udf,
    build_range_mask,
    has_letter,
    sanitize_utf8,
    splitmix64_finalize,
    make_struct_array,
    compute_rolling_hashes,
)

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8

COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper_words",
    "n_letterless_words",
    "n_doubled_words",
)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    is_non_blank = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    text_indices = pc.list_parent_indices(lines_by_text).to_numpy()[is_non_blank]
    is_duplicate = pd.Index(
        text_indices << 32 | lines.dictionary_encode().indices.to_numpy()[is_non_blank]
    ).duplicated()
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        text_indices[is_duplicate], minlength=len(texts)
    )


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in the same text."""
    text_word_keys = (
        np.repeat(np.arange(1, len(words.counts) + 1) << 32, words.counts) | words.ids
    )
    _, starts = words.windows(REPEAT_WINDOW)
    window_hashes = compute_rolling_hashes(
        splitmix64_finalize(text_word_keys.view(np.uint64)), REPEAT_WINDOW
    )[starts]
    repeated_starts = starts[pd.Series(window_hashes).duplicated(keep=False).to_numpy()]
    return build_range_mask(
        len(words.ids), repeated_starts, repeated_starts + REPEAT_WINDOW
    )


def _is_doubled(words: TokenizedTexts) -> np.ndarray:
    equals_previous = np.diff(words.ids, prepend=-1) == 0
    equals_previous[words.offsets[:-1][words.counts > 0]] = False
    return equals_previous


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    is_upper = pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False) & (
        lengths > 1
    )
    n_lines, n_dup_lines = _count_lines(texts)
    return make_struct_array(
        n_words=words.counts,
        word_chars=words.total(lengths[words.ids]),
        n_symbols=words.total(
            pc.count_substring_regex(words.vocabulary, SYMBOLS).to_numpy()[words.ids]
        ),
        n_dup_lines=n_dup_lines,
        n_repeat_words=words.total(_in_repeated_window(words)),
        n_lines=n_lines,
        n_upper_words=words.total(is_upper[words.ids]),
        n_letterless_words=words.total(~has_letter(words.vocabulary)[words.ids]),
        n_doubled_words=words.total(_is_doubled(words)),
    )


def text_counts(text: Column | str) -> Column:
    """Return a struct column of the `COUNT_FIELDS`, which are all 0 for a null or empty text.

    ``word_chars`` counts the code points in words, and ``n_symbols`` those matching `SYMBOLS`. ``n_lines`` counts
    non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts the words in
    eight-word windows that occur more than once, including first occurrences. ``n_upper_words`` counts uppercase
    words of two or more characters, and ``n_doubled_words`` counts words equal to the previous word.
    """
    return chunked_udf(
        lambda: _compute_text_counts, ", ".join(f"{name} long" for name in COUNT_FIELDS)
    )(sanitize_utf8(text))
