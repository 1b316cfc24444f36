"""Language identification with one unigram model per language, over one fixed public vocabulary.

A text's probability in a language is marginalised over all segmentations into vocabulary pieces, using the forward
algorithm. Pieces don't cross whitespace, so the probability factorises over words, and a task scores each distinct
word in a chunk once. Scoring is case-insensitive and ignores words without a letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    explode,
    get,
    lit,
    pmod,
    split,
    xxhash64,
)

from civicmill.llm.frames import (
    nest_columns,
    stored_steps,
    unnest_columns,
    expand_struct,
)
from civicmill.llm.lattice import Lattice, PieceTrie
from civicmill.llm.vocabularies import read_ranks
from civicmill.llm.words import (
    WHITESPACE_PATTERN,
    Kernel,
    TokenizedTexts,
    chunked_udf,
    has_letter,
    sanitize_utf8,
    make_struct_array,
)

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 5_000
MIN_SCORE = 0.65

# Caps the size of the model, which is collected and broadcast: four bytes per (language, piece) pair.
MAX_LANGUAGES = 500

# Fraction of each language's probability mass that is spread uniformly, so no text has zero probability.
_SMOOTHING = 0.02
# Longer pieces are separator lines and banners, and would overflow the scaled forward sums.
_MAX_PIECE_LENGTH = 32


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probabilities`` has shape ``(len(languages), len(pieces))``."""

    languages: list[str]
    pieces: list[bytes]
    log_probabilities: np.ndarray


def _spelled(words: pa.Array) -> pa.Array:
    """Normalise words to match the vocabulary: lowercase them and prepend the space that marks a word start."""
    return pc.binary_replace_slice(pc.utf8_lower(words), 0, 0, " ")


def _count_pieces(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run the E-step on one partition of word counts, yielding the expected count of each piece per language."""
    pieces, log_probabilities = model.value
    trie = None
    expected_counts = np.zeros(log_probabilities.shape)
    for batch in batches:
        trie = trie or PieceTrie(pieces)
        for language in batch["language"].unique().to_pylist():
            language_rows = batch.filter(pc.equal(batch["language"], language))
            lattice = Lattice(trie, _spelled(language_rows["word"]))
            expected_counts[language] += lattice.expected_counts(
                log_probabilities[language], language_rows["count"].to_numpy()
            )
    nonzero_indices = np.flatnonzero(expected_counts)
    yield pa.record_batch(
        {"cell": nonzero_indices, "uses": expected_counts.ravel()[nonzero_indices]}
    )


def _run_em_step(
    word_counts: DataFrame, pieces: list[bytes], log_probabilities: np.ndarray
) -> np.ndarray:
    """Run one expectation-maximisation iteration and return the updated log-probabilities."""
    broadcast_model = word_counts.sparkSession.sparkContext.broadcast(
        (pieces, log_probabilities)
    )
    partial_counts = word_counts.mapInArrow(
        partial(_count_pieces, broadcast_model), "cell long, uses double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    broadcast_model.unpersist()
    expected_counts = np.full(log_probabilities.shape, np.finfo(float).tiny)
    expected_counts.ravel()[totals["cell"].to_numpy()] += totals["uses"].to_numpy()
    probabilities = expected_counts / expected_counts.sum(axis=1, keepdims=True)
    return np.log((1 - _SMOOTHING) * probabilities + _SMOOTHING / len(pieces)).astype(
        np.float32
    )


def fit_languages(
    labelled: DataFrame,
    ranks_path: str,
    documents_per_language: int | None = DOCUMENTS_PER_LANGUAGE,
    iterations: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit each language's piece probabilities by expectation maximisation, keeping the vocabulary fixed.

    Languages with more than ``documents_per_language`` documents are downsampled to about that many whole documents,
    by a hash of id and text, so the model doesn't depend on partitioning. Pass None to train on all documents.

    Rows with a null label or text, or with the label ``und``, are ignored. Duplicate rows are each counted.
    If there are no usable rows, the model has no languages.
    """
    pieces = [
        piece for piece in read_ranks(ranks_path) if len(piece) <= _MAX_PIECE_LENGTH
    ]
    examples = labelled.select(
        col(label_column).cast("string").alias("label"),
        col(text_column).alias("text"),
        (pmod(xxhash64(id_column, text_column), 2**53) / 2**53).alias("draw"),
    ).filter((col("label") != UNDETERMINED) & col("text").isNotNull())
    label_counts = dict(
        examples.groupBy("label")
        .count()
        .orderBy("label")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{label_column} has more than {MAX_LANGUAGES} values, too many to be languages."
        )
    log_probabilities = np.full(
        (len(label_counts), len(pieces)), -np.log(len(pieces)), np.float32
    )
    if not label_counts:
        return LanguageModel([], pieces, log_probabilities)

    sample_fractions = lit(
        [(documents_per_language or count) / count for count in label_counts.values()]
    )
    indexed = examples.withColumn(
        "language",
        array_position(lit(list(label_counts)), col("label")).cast("int") - 1,
    )
    sample = indexed.filter(col("draw") < get(sample_fractions, "language"))
    words = sample.select(
        "language",
        explode(split(sanitize_utf8("text"), f"{WHITESPACE_PATTERN}+")).alias("word"),
    )
    with stored_steps(labelled.sparkSession) as store:
        word_counts = store(
            words.filter(col("word").rlike(r"\p{L}"))
            .groupBy("language", "word")
            .count()
        )
        for _ in range(iterations):
            log_probabilities = _run_em_step(word_counts, pieces, log_probabilities)
    return LanguageModel(list(label_counts), pieces, log_probabilities)


def _make_predict_kernel(model: Broadcast) -> Kernel:
    languages, pieces, log_probabilities = model.value
    trie = PieceTrie(pieces)
    labels = pa.array([*languages, UNDETERMINED])

    def predict(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts)
        letter_mask = has_letter(words.vocabulary)
        lattice = Lattice(trie, _spelled(words.vocabulary))
        word_scores = (
            lattice.log_likelihoods(language_log_probs) * letter_mask
            for language_log_probs in log_probabilities
        )
        text_scores = np.array(
            [words.total(scores[words.ids]) for scores in word_scores]
        )
        posterior = 1 / np.exp(text_scores - text_scores.max(axis=0)).sum(axis=0)
        is_scorable = words.total(letter_mask[words.ids]) > 0
        label_indices = np.where(
            is_scorable, text_scores.argmax(axis=0), len(languages)
        )
        return make_struct_array(
            lang_pred=labels.take(label_indices), score=posterior * is_scorable
        )

    return predict


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add each full text's most likely language, ``lang_pred``, and its posterior under a uniform prior, ``score``.

    Uses only the text column and needs no shuffle. Texts that are null, empty or contain no letter get ``und``
    and 0, as do all texts if the model has no languages. Ties go to the first language in lexicographic order.
    """
    if not model.languages:
        return unnest_columns(
            nest_columns(documents), lang_pred=lit(UNDETERMINED), score=lit(0.0)
        )
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.languages, model.pieces, model.log_probabilities)
    )
    predict_udf = chunked_udf(
        partial(_make_predict_kernel, broadcast_model), "lang_pred string, score double"
    )
    return expand_struct(documents, predict_udf(sanitize_utf8(text_column)))


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    text_column: str = "text",
) -> DataFrame:
    """Return the documents, unchanged, whose predicted language has a score of at least ``min_score``.

    A model with no languages can't classify text, so in that case only texts without a letter are dropped.
    """
    if not model.languages:
        return documents.filter(col(text_column).rlike(r"\p{L}"))
    predictions = identify_languages(
        nest_columns(documents, text=col(text_column)), model
    )
    return unnest_columns(
        predictions.filter(
            (col("lang_pred") != UNDETERMINED) & (col("score") >= min_score)
        )
    )
