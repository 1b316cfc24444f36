"""Tokenize whole texts with a ``tokenizers`` file, returning token ids as packed little-endian uint32 bytes."""

from __future__ import annotations

import os
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from civicmill.llm.vocabularies import read_vocabulary
from civicmill.llm.words import Kernel, TokenizedTexts, chunked_udf, sanitize_utf8

ID_TYPE = np.dtype("<u4")

# Per-worker cache limit, about 20 MB. Frequent words appear early, so a full cache simply stops adding entries.
REMEMBERED_WORDS = 500_000

_WORDS_PER_CALL = 256
_SEPARATOR = "\x01"


class _Encoder:
    """A tokenizer wrapper with a word-level cache.

    ``cache`` holds parallel ``words`` and ``ids`` arrays, which use far less memory than one object per word.
    """

    def __init__(self, tokenizer_json: str, cache: dict[str, pa.Array]):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._ids(_SEPARATOR)
        self._known = cache

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )

    def ignores_spacing(self) -> bool:
        """Check whether the tokenizer drops whitespace, so that a text's ids are its words' ids concatenated."""
        sample_words = ["In", "to", "it's", "1", "2", ",", "."]
        expected_ids = np.concatenate([self._ids(word) for word in sample_words])
        return all(
            np.array_equal(self._ids(space + space.join(sample_words)), expected_ids)
            for space in " \t\n\v\f\r"
        )

    def _each(self, words: tuple[str, ...]) -> list[bytes]:
        """Encode each word. Call overhead dominates, so use one call if the ids can be split on a separator token."""
        ids = self._ids(f" {_SEPARATOR} ".join(words))
        separator_indices = (
            np.flatnonzero(ids == self._separator[0]).tolist()
            if len(self._separator) == 1
            else []
        )
        if len(separator_indices) != len(words) - 1:
            return [self._ids(word).tobytes() for word in words]
        return [
            ids[prev_end + 1 : end].tobytes()
            for prev_end, end in pairwise([-1, *separator_indices, len(ids)])
        ]

    def _spelled(self, distinct_words: pa.Array) -> pa.Array:
        """Return the token ids of each word, calling the tokenizer only for cache misses."""
        cache = self._known
        positions = pc.index_in(cache["words"], distinct_words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_words = distinct_words.take(miss_indices)
        encoded = (
            ids
            for batch in batched(new_words.to_numpy(False), _WORDS_PER_CALL)
            for ids in self._each(batch)
        )
        new_ids = pa.array(encoded, pa.binary(), size=len(miss_indices))
        all_ids = pa.concat_arrays([cache["ids"].filter(positions.is_valid()), new_ids])
        if len(cache["words"]) < REMEMBERED_WORDS:
            cache.update(
                words=pa.concat_arrays([cache["words"], new_words]),
                ids=pa.concat_arrays([cache["ids"], new_ids]),
            )
        return all_ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def by_text(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._ids(text).tobytes() for text in texts.to_pylist()], pa.binary()
        )

    def by_word(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts)
        encoded_words = self._spelled(words.vocabulary.cast(pa.string()))
        return pc.binary_join(
            pa.LargeListArray.from_arrays(words.offsets, encoded_words.take(words.ids)),
            b"",
        )


def _start(shipped: Broadcast) -> Kernel:
    encoder = _Encoder(*shipped.value)
    return encoder.by_word if encoder.ignores_spacing() else encoder.by_text


def token_ids(spark: SparkSession, text: Column | str, tokenizer_path: str) -> Column:
    """Return the token ids of each whole text, without adding special tokens.

    Special token strings in the input are encoded as ordinary text. Null and empty texts produce no ids.
    """
    # Each worker keeps its own copy of a broadcast variable, so cached words are reused by its later tasks.
    cache = {"words": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
    encoder_broadcast = spark.sparkContext.broadcast(
        (read_vocabulary(tokenizer_path), cache)
    )
    return chunked_udf(partial(_start, encoder_broadcast), "binary")(
        sanitize_utf8(text)
    )
