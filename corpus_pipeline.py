"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but the last preserve
the document schema. `run` persists every stage, so none is recomputed after an executor failure or a restart.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, length, lit, when

from civicmill.llm.frames import nest_columns, unnest_columns
from civicmill.llm.jaccard import drop_near_duplicates
from civicmill.llm.language import fit_languages, filter_by_language
from civicmill.llm.packing import pack_pieces
from civicmill.llm.quality import filter_by_quality
from civicmill.llm.queries import LANGUAGE_VOCABULARY, checksummed_pieces, read_table
from civicmill.llm.substrings import remove_duplicate_substrings
from civicmill.llm.vocabularies import resolve_tokenizer_path
from civicmill.runtime.folders import Folder
from civicmill.runtime.scratch import new_scratch_location
from civicmill.runtime.session import build_session
from civicmill.sources.table import Table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short or repetitive, and outliers within their language and source."""
    return filter_by_quality(docs)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop texts that clearly match no known language.

    A document's own label, null or not, is ignored when classifying it. Texts with no letters are always dropped.
    """
    return filter_by_language(
        docs, fit_languages(docs, resolve_tokenizer_path(LANGUAGE_VOCABULARY))
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    Exact duplicate rows also form a cluster. Texts with no words never match another document.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a lower-id document, and recompute ``n_chars``.

    Documents with every word removed are dropped. Those with none removed, such as null or empty texts, are unchanged.
    """
    nested = nest_columns(docs, doc_id=col("doc_id"), text=col("text"))
    deduplicated = remove_duplicate_substrings(
        nested.withColumn("row", col("row").withField("text", lit("")))
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("row.n_chars"))
    return unnest_columns(
        deduplicated.filter("n_removed = 0 OR n_removed < n_words"),
        "text",
        n_chars=n_chars,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences. A null or empty text yields only the end-of-document token."""
    return pack_pieces(checksummed_pieces(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply the `STAGES` to the documents in ``sf_dir`` and return the packed pieces with their token ``ids``.

    Each stage is written under its name in ``output``, which defaults to a shared scratch directory. Rerunning with
    the same ``output`` resumes after the last completed stage.
    """
    output_dir = Folder(spark, output or new_scratch_location(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = Table(output_dir / name)
        if not table.exists:
            table.replace(stage(spark, docs, sf_dir), notes={"input": sf_dir})
        if table.notes["input"] != sf_dir:
            raise FileExistsError(
                f"{output_dir.uri} holds a run over {table.notes['input']}."
            )
        docs = table.read()
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("folder", help="holds documents.parquet")
    parser.add_argument(
        "output",
        help="where the stages are stored; give the same one to continue a stopped run",
    )
    args = parser.parse_args()
    packed = run(build_session(), args.folder, args.output)
    packed.agg(
        count_distinct("sequence_id").alias("sequences"),
        F.sum("length").alias("tokens"),
    ).show()


if __name__ == "__main__":
    main()
