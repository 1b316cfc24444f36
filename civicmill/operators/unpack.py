"""Parse JSON strings into columns and rows."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from civicmill.functions import payload
from civicmill.operators.steps import Step, apply_steps, once


def _parsing_steps(parse_expr: str, extract_expr: str, output_col: str) -> list[Step]:
    return [
        Step(["*", f"{once(parse_expr)} AS _parsed"]),
        Step(["* EXCEPT (_parsed)", f"{extract_expr} AS {output_col}"]),
    ]


def parse_json_object_steps(
    json_col: str,
    keys: Collection[str],
    output_col: str,
    numeric_keys: Collection[str] = (),
) -> list[Step]:
    """Return steps that extract ``keys`` as strings into the struct ``output_col``; null unless ``json_col`` is a JSON object.

    ``numeric_keys`` usually hold numbers and are read as variants, which keep their exact value without a second parse.
    """
    fields = {key: "variant" if key in numeric_keys else "string" for key in keys}
    return _parsing_steps(
        payload.parse_object(json_col, fields),
        once(payload.valid_object_or_null("_parsed", json_col, fields)),
        output_col,
    )


def with_member_types(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Add the ``key`` and JSON ``type`` of each object member; null unless ``json_col`` is a JSON object."""
    return apply_steps(
        df,
        _parsing_steps(
            payload.parse_members(json_col), payload.member_types("_parsed"), output_col
        ),
    )


def with_json_value(
    df: DataFrame, json_col: str, sql_type: str, output_col: str
) -> DataFrame:
    """Add ``json_col`` parsed as ``sql_type``, which may contain variants; null on malformed JSON or a type mismatch."""
    value_expr = once(payload.valid_variant_or_null("_parsed", sql_type))
    return apply_steps(
        df, _parsing_steps(payload.parse_variant(json_col), value_expr, output_col)
    )


def with_array_length(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Add the number of elements; null unless ``json_col`` is a single well-formed JSON array."""
    length_expr = (
        f"cast(array_size({payload.valid_array_or_null('_parsed')}) AS bigint)"
    )
    return apply_steps(
        df, _parsing_steps(payload.parse_array(json_col), length_expr, output_col)
    )


def with_array_elements(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Replace ``json_col`` with its elements as JSON strings; null unless it is a single well-formed JSON array.

    Numbers keep their original digits. The few payloads whose strings the fast parser might alter are reparsed
    as variants. Variants can't hold objects with duplicate keys, so those fall back to the fast parser's result.
    """
    df = df.withColumn(json_col, expr(payload.escape_floats(json_col)))
    parsed_df = apply_steps(
        df,
        _parsing_steps(
            payload.parse_array(json_col),
            payload.valid_array_or_null("_parsed"),
            "_quick",
        ),
    )
    reparse_df = parsed_df.withColumn(
        json_col, when(expr(payload.may_be_altered(json_col, "_quick")), col(json_col))
    )
    elements_expr = f"""transform(coalesce(transform(_exact, element -> to_json(element)), _quick),
                             element -> coalesce({payload.unescape_floats("element")}, 'null'))"""
    return (
        with_json_value(reparse_df, json_col, "array<variant>", "_exact")
        .withColumn(output_col, expr(once(elements_expr)))
        .drop(json_col, "_quick", "_exact")
    )
