"""Queries that run each corpus operator on a full table. Every query takes ``(spark, folder)``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html) and ``embeddings``
(vec_id, embedding). Where an operator returns texts or token ids, the query reports their digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from civicmill.llm.bpe import round_trip
from civicmill.llm.html_text import extract_text
from civicmill.llm.jaccard import find_near_duplicate_groups
from civicmill.llm.language import fit_languages, identify_languages
from civicmill.llm.neighbours import find_nearest_neighbours
from civicmill.llm.packing import tokenize_into_pieces, pack_pieces
from civicmill.llm.quality import evaluate_quality
from civicmill.llm.sharding import SlotMapStore, assign_shards
from civicmill.llm.substrings import remove_duplicate_substrings
from civicmill.llm.url_rules import ALLOW, BLOCK, apply_url_rules, create_rules_df
from civicmill.llm.vocabularies import resolve_tokenizer_path
from civicmill.llm.words import WHITESPACE_PATTERN
from civicmill.runtime.scratch import new_scratch_location

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16

URL_RULES = {
    "org/": ALLOW,
    "example.org/es/": BLOCK,
    "example.org/en/1": BLOCK,
    "com/fr/": ALLOW,
    "com/de/": BLOCK,
}

LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
BPE_VOCABULARY = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def slot_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 40 shards of near-equal byte size. ``slot`` is a document's position within its shard."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    sizes_df = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    map_store = SlotMapStore(spark, new_scratch_location(spark, "slot-maps"))
    return assign_shards(
        sizes_df, ["doc_id", "text_crc32"], col("size"), SHARDS, map_store
    ).select(
        *sizes_df.columns,
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by the longest rule matching its URL. Pages with no matching rule are allowed."""
    urls = read_table(spark, folder, "pages").select("page_id", "url")
    return apply_url_rules(urls, create_rules_df(spark, URL_RULES)).drop("url")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Train on three quarters of the documents and predict the language of all of them."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    model = fit_languages(
        documents.filter("NOT held_out"), resolve_tokenizer_path(LANGUAGE_VOCABULARY)
    )
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document against the base rules and the thresholds for its language and source."""
    evaluated_df = evaluate_quality(read_table(spark, folder, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that occur in a document with a smaller id, and hash the remaining text."""
    deduped_df = remove_duplicate_substrings(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    normalized_text = trim(
        regexp_replace(
            coalesce("text", lit("")), rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " "
        )
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the title and formatted visible text of each page."""
    return extract_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "title", "text"
    )


def prefix_forest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """For each row whose id is divisible by 50, find the five nearest of all embeddings by cosine similarity."""
    embeddings = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 50 = 0"), count=5
    )


def checksummed_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents into pieces of at most 2,048 tokens, each with a checksum of its ``ids``."""
    pieces = tokenize_into_pieces(
        documents, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens with little padding."""
    return pack_pieces(
        checksummed_pieces(read_table(spark, folder, "documents")).drop("ids")
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 85% over four-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=4, percent=85
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document with a byte-level vocabulary, decode the token ids, and hash both results."""
    return round_trip(
        read_table(spark, folder, "documents"), resolve_tokenizer_path(BPE_VOCABULARY)
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
