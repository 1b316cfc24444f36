"""Skew-resistant deduplication to the latest record per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, spark_partition_id

from civicmill.operators.joins import hash_filter_position
from civicmill.operators.steps import Step, apply_steps, build_view_sql

# Maximum number of buckets in the hash filter of `keep_latest_narrow`, which bounds its broadcast size.
_FILTER_BUCKETS = 2**22


def _latest_first_window(keys: Sequence[str], order_by: Sequence[str]) -> str:
    return f"(PARTITION BY {', '.join(keys)} ORDER BY {', '.join(f'{column} DESC NULLS LAST' for column in order_by)})"


def latest_steps(keys: Sequence[str], order_by: Sequence[str]) -> list[Step]:
    """Return the steps that implement `keep_latest`."""
    row_number_expr = f"row_number() OVER {_latest_first_window(keys, order_by)}"
    return [
        Step(["*", f"{row_number_expr} AS _place"]),
        Step(["* EXCEPT (_place)"], where="_place = 1"),
    ]


def _with_group_split_sql(table: str, group_by: Sequence[str]) -> str:
    """Return SQL that adds each row's input split, ``_split``, and ``_home`` to a file-based catalog table.

    ``_home`` is the split known to hold the row's whole group, or null. It is computed from the ``group_by``
    columns alone and joined back with a broadcast of bounded size.
    """
    bucket_expr = f"pmod(xxhash64({', '.join(group_by)}), {_FILTER_BUCKETS}) AS _bucket"
    split_id = "xxhash64(_metadata.file_path, _metadata.file_block_start, _metadata.file_block_length)"
    return f"""(
        SELECT /*+ BROADCAST(homes) */ * EXCEPT (_bucket)
        FROM (SELECT *, {bucket_expr}, {split_id} AS _split FROM {table})
        LEFT JOIN (
            SELECT {bucket_expr}, if(min({split_id}) = max({split_id}), min({split_id}), NULL) AS _home FROM {table} GROUP BY ALL
        ) AS homes USING (_bucket))"""


def with_colocation_flag_sql(
    table: str,
    group_by: Sequence[str],
    steps: Sequence[Step],
    keys: Sequence[str],
    is_wide: str = "true",
) -> str:
    """Return SQL that applies ``steps`` to a file-based catalog table and adds the colocation flag ``_together``.

    The flag is true only if one task reads all rows that share a row's ``group_by`` and ``keys``: either its whole
    group is in one split, or it is the only such row. To detect the latter, ``steps`` is applied again to groups that
    span splits and their key hashes are counted. Duplicate hashes are broadcast in a filter of bounded size. Rows that
    fail ``is_wide`` aren't worth this extra pass and skip it. Tied rows must agree on ``is_wide``.
    """
    source_sql = _with_group_split_sql(table, group_by)
    is_counted = f"_home IS NULL AND ({is_wide})"
    hash_expr = f"xxhash64({', '.join([*group_by, *keys])}) AS _code"
    word, bit = hash_filter_position("_code")
    hashes_sql = build_view_sql(
        source_sql, [Step(["*"], where=is_counted), *steps, Step([hash_expr])]
    )
    return f"""(
        SELECT /*+ BROADCAST(repeats) */ * EXCEPT (_split, _home, _code, _word, _bits),
            if({is_counted}, bit_get(coalesce(_bits, 0L), {bit}) = 0, _split <=> _home) AS _together
        FROM ({build_view_sql(source_sql, [*steps, Step(["*", hash_expr])])})
        LEFT JOIN (
            SELECT {word} AS _word, bit_or(shiftleft(1L, {bit})) AS _bits
            FROM (SELECT _code FROM ({hashes_sql}) GROUP BY _code HAVING count(*) > 1) GROUP BY ALL
        ) AS repeats ON {word} = _word)"""


def narrow_latest_steps(
    keys: Sequence[str], order_by: Sequence[str], tie_breakers: Sequence[str]
) -> list[Step]:
    """Like `latest_steps`, for wide ``tie_breakers`` that are expensive to shuffle.

    The input must be flagged by `with_colocation_flag_sql` on ``keys`` and a subset of ``order_by``. When one task
    holds all rows that could tie, it sorts them locally and shuffles their ranks instead. The tie-breakers
    themselves are shuffled only for the remaining rows.
    """
    tie_breaker_exprs = [
        "if(_together, _rank, NULL)",
        *(f"if(_together, NULL, {column})" for column in tie_breakers),
    ]
    return [
        Step(["*"], sort_by=[*keys, *order_by, *tie_breakers]),
        Step(["*", "monotonically_increasing_id() AS _rank"]),
        *latest_steps(keys, [*order_by, *tie_breaker_exprs]),
        Step(["* EXCEPT (_together, _rank)"]),
    ]


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by`` values.

    Spark also applies the limit before the shuffle, so a hot key shuffles one row per input partition.
    """
    return apply_steps(df, latest_steps(keys, order_by))


def keep_latest_narrow(
    source_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    order_by: Sequence[str],
    tie_breakers: Sequence[str],
    value_cols: Sequence[str],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Like `keep_latest` on ``transform(source_df)``, for ``tie_breakers`` that are too wide to shuffle.

    Returns the keys, the latest row's ``order_by`` and ``value_cols``, and ``aggregates`` over all rows of the key.

    Each task sorts its rows by the tie-breakers and shuffles their ranks instead, which resolves all ties within a
    task. Tied rows are almost always colocated. For ties across tasks, the rows of ``source_df`` with those
    ``order_by`` values are transformed again and compared in full. A hash filter of bounded size selects them, and
    adaptive query execution skips that second scan if no key needs it. A null key keeps an arbitrary tied row.
    """
    keys, fields = list(keys), [
        column
        for column in dict.fromkeys([*order_by, *value_cols])
        if column not in keys
    ]
    ranked_df = (
        transform(source_df)
        .sortWithinPartitions(*dict.fromkeys([*keys, *order_by, *tie_breakers]))
        .selectExpr(
            "*",
            "monotonically_increasing_id() AS _place",
            "spark_partition_id() AS _task",
        )
    )
    top_ranked_df = ranked_df.groupBy(*keys).agg(
        expr(
            f"max(struct({', '.join(dict.fromkeys([*order_by, '_task', '_place', *fields]))})) AS _best"
        ),
        expr(f"max(struct({', '.join(order_by)}, -_task AS _task)) AS _rival"),
        *aggregates,
    )
    has_cross_task_tie = "_best._task != -_rival._task"

    def build_bucket_expr(prefix: str) -> str:
        return f"pmod(xxhash64({', '.join(prefix + column for column in order_by)}), {_FILTER_BUCKETS})"

    buckets_df = (
        top_ranked_df.filter(has_cross_task_tie)
        .selectExpr(f"{build_bucket_expr('_best.')} AS _bucket")
        .distinct()
    )
    candidates_df = transform(
        source_df.join(
            broadcast(buckets_df),
            expr(f"{build_bucket_expr('')} = _bucket"),
            "left_semi",
        )
    )
    deduplicated_df = keep_latest(candidates_df, keys, [*order_by, *tie_breakers])
    resolved_df = deduplicated_df.selectExpr(
        *keys, f"struct({', '.join(fields)}) AS _exact"
    )
    top_ranked_expr = (
        f"struct({', '.join(f'_best.{column} AS {column}' for column in fields)})"
    )
    return (
        top_ranked_df.join(resolved_df, keys, "left")
        .selectExpr(
            "*",
            f"if({has_cross_task_tie} AND _exact IS NOT NULL, _exact, {top_ranked_expr}) AS _latest",
        )
        .selectExpr("* EXCEPT (_best, _rival, _exact, _latest)", "_latest.*")
    )


def flag_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], flag_col: str
) -> DataFrame:
    """Keep every row of a stored table and flag the row per key that `keep_latest` would keep.

    A single window per key would put a hot key in one task. Rows are first ranked per key and input
    partition, which splits even exact duplicates, and only the top rows are ranked again per key.
    """

    def is_first(*partition_by: str) -> Column:
        # Unlike row_number, lag gives both branches below the same plan, so they reuse one shuffle.
        return expr(
            f"lag(false, 1, true) OVER {_latest_first_window(partition_by, order_by)}"
        )

    partial_df = df.withColumn("_heat", spark_partition_id()).withColumn(
        flag_col, is_first(*keys, "_heat")
    )
    candidates_df = partial_df.filter(flag_col).withColumn(flag_col, is_first(*keys))
    return partial_df.filter(~col(flag_col)).union(candidates_df).drop("_heat")
