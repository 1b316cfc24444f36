"""Small synthetic test corpora and pure-Python reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import make_df

Row = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "a\u00a0b\u2003c\x1cd",
    "né 雪 🙂\x00 İ ß",
    "12 34 !!",
    "x" * 70_000,
]

# Column names that the operators use internally, or that need quoting.
COLLIDING_COLUMNS = (
    "row key size salt _salt target token variant node component scope counts limits prefix spans lane arrival "
    "id vector shard label document others kept_text a.b `"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, length: int, vocabulary: int = 5_000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    result = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(result))
        result[index : index + rng.randrange(2)] = random_words(rng, 1, 10**9)
    return result


def generate_synthetic_text(rng: random.Random, language: str, num_words: int) -> str:
    """Generate random text from the syllables of a synthetic language."""
    syllables = {
        "xa": "the an ing er of sh",
        "xb": "sch ein ung ö keit zu",
        "xc": "ción ado ñ que la os",
    }[language]
    words = (
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    return make_df(spark, "doc_id long, text string", rows)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS))


def colliding_columns_preserved(df: DataFrame, ignored_column: str = "") -> bool:
    return all(
        row[name] == name
        for row in df.collect()
        for name in COLLIDING_COLUMNS
        if name != ignored_column
    )


def plain_counts(text: str | None) -> tuple[int, ...]:
    """Count words, word characters, symbols, duplicate lines, and words covered by repeated 8-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_deduplicated_words(
    rows: Sequence[Row], ngram_size: int
) -> list[list[str]]:
    """Return each row's words, excluding those in an n-gram that also occurs in a row with a smaller ID."""

    def iter_ngrams(words: list[str]) -> Iterable[tuple[int, str]]:
        return (
            (start, " ".join(words[start : start + ngram_size]))
            for start in range(len(words) - ngram_size + 1)
        )

    min_id_by_ngram: dict[str, int] = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, ngram in iter_ngrams(split_words(text)):
            min_id_by_ngram.setdefault(ngram, doc_id)
    deduplicated = []
    for doc_id, text in rows:
        words = split_words(text)
        duplicate_starts = [
            start
            for start, ngram in iter_ngrams(words)
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(ngram_size)
        }
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return deduplicated


def reference_shingles(
    text: str | None, shingle_size: int
) -> frozenset[tuple[bytes, ...]]:
    words = [word.encode().lower() for word in split_words(text)]
    return frozenset(
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def reference_duplicate_groups(
    rows: Sequence[Row], shingle_size: int, threshold_percent: int
) -> Counter[tuple]:
    """Return each row's ID, shingle count and minimum ID in its connected component, using all-pairs Jaccard."""
    shingle_sets = [reference_shingles(text, shingle_size) for _, text in rows]
    labels = list(range(len(rows)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        min_size, max_size = sorted((len(left), len(right)))
        if (
            min_size
            and labels[i] != labels[j]
            and 100 * min_size >= threshold_percent * max_size
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_percent * (min_size + max_size - overlap):
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    min_id_by_label: dict[int, int] = {}
    for (doc_id, _), label in zip(rows, labels, strict=True):
        if doc_id is not None:
            min_id_by_label[label] = min(doc_id, min_id_by_label.get(label, doc_id))
    return Counter(
        (row[0], len(shingles), min_id_by_label.get(label))
        for row, shingles, label in zip(rows, shingle_sets, labels, strict=True)
    )
