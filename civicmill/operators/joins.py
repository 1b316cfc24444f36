"""Skew-resistant joins of a large DataFrame to a lookup, where a few hot keys hold most of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from civicmill.runtime.scratch import Materializer
from civicmill.runtime.sizes import estimated_bytes

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024

# One salt per bit of a bigint, so a simple aggregate can collect the salts in use as a bitmask.
NUM_SALTS = 64

# Maximum number of 64-bit words in a hash filter, which bounds its broadcast size.
_FILTER_WORDS = 2**19


def _with_salt(df: DataFrame, spread: Sequence[str]) -> DataFrame:
    return df.withColumn("_salt", pmod(xxhash64(*spread), lit(NUM_SALTS)).cast("int"))


def _salt_bitmask() -> Column:
    return expr("bit_or(shiftleft(1L, _salt)) AS _salts")


def _replicate_per_salt(df: DataFrame) -> DataFrame:
    replicated_df = df.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    )
    return replicated_df.filter("bit_get(_salts, _salt) = 1").drop("_salts")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "left",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    spread: Sequence[str] | None = None,
) -> DataFrame:
    """Run a left, inner, semi or anti join on ``join_key`` that stays balanced when ``df`` is heavily skewed.

    The lookup is broadcast only if its size is known to be within the limit. Otherwise it is replicated for
    every salt, and ``df`` is salted by a hash of the ``spread`` columns (all columns by default).
    """
    if estimated_bytes(lookup_df) <= broadcast_limit:
        return df.join(broadcast(lookup_df), join_key, how)
    replicated_df = _replicate_per_salt(
        lookup_df.withColumn("_salts", lit(-1).cast("long"))
    )
    return (
        _with_salt(df, spread or df.columns)
        .join(replicated_df, [join_key, "_salt"], how)
        .drop("_salt")
    )


def hash_filter_position(hash_expr: str) -> tuple[str, str]:
    """Return SQL expressions for the word index and bit offset of ``hash_expr`` in a hash filter."""
    return (
        f"pmod(shiftright({hash_expr}, 6), {_FILTER_WORDS})",
        f"int({hash_expr} & 63)",
    )


def apply_hash_filter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the rows of ``df`` that may match ``keys_df`` on the latter's columns, without shuffling ``df``.

    Uses a single-hash Bloom filter of bounded size, so false positives grow with ``keys_df``. Column types must match.
    """
    word, bit = hash_filter_position(f"xxhash64({', '.join(keys_df.columns)})")
    filter_df = keys_df.groupBy(expr(f"{word} AS _word")).agg(
        expr(f"bit_or(shiftleft(1L, {bit})) AS _bits")
    )
    return df.join(
        broadcast(filter_df),
        expr(f"{word} = _word AND bit_get(_bits, {bit}) = 1"),
        "left_semi",
    )


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Like `join_lookup`, for a lookup that grows with ``df`` and is too large to broadcast or fully replicate.

    Each lookup row is replicated only for the salts its key has in ``df``, so rare keys don't fan out. ``df`` is
    read twice.
    """
    salted_df = _with_salt(df, spread)
    replicated_df = _replicate_per_salt(
        salted_df.groupBy(join_key).agg(_salt_bitmask()).join(lookup_df, join_key)
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], how).drop("_salt")


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    spread: Sequence[str],
    aggregates: Sequence[Column],
    having: str = "true",
    materialize: Materializer = lambda totals_df: totals_df,
) -> DataFrame:
    """Add per-group ``aggregates`` to each row, keeping only groups that satisfy ``having``. Keys must not be null.

    A window would put a whole group in one task. Instead, groups are partially aggregated before the shuffle and
    joined back as in `join_skewed`. ``materialize`` can persist the aggregates before the join. ``df`` is read twice.
    """
    salted_df = _with_salt(df, spread)
    group_totals_df = materialize(
        salted_df.groupBy(*keys).agg(*aggregates, _salt_bitmask()).filter(having)
    )
    return salted_df.join(_replicate_per_salt(group_totals_df), [*keys, "_salt"]).drop(
        "_salt"
    )
