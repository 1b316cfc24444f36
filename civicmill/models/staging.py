"""Parse, deduplicate and clean raw JSON records into one row per complaint."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame

from civicmill.functions.numeric import parse_decimal, null_if_out_of_range
from civicmill.functions.temporal import parse_timestamp
from civicmill.functions.text import blank_to_null, placeholder_to_null, title_case
from civicmill.models.vocabulary import (
    BOROUGH_PLACEHOLDERS,
    LATITUDE_BOUNDS,
    LONGITUDE_BOUNDS,
)
from civicmill.operators.latest import (
    keep_latest_narrow,
    narrow_latest_steps,
    with_colocation_flag_sql,
)
from civicmill.operators.steps import Step, apply_steps, alias_exprs
from civicmill.operators.unpack import parse_json_object_steps

# Maps each model column to its key in the source JSON payload.
PAYLOAD_KEYS = {
    "complaint_id": "unique_key",
    "created_at": "created_date",
    "closed_at": "closed_date",
    "resolution_updated_at": "resolution_action_updated_date",
    "agency_code": "agency",
    "agency_name": "agency_name",
    "complaint_type": "complaint_type",
    "complaint_descriptor": "descriptor",
    "status": "status",
    "resolution_description": "resolution_description",
    "incident_zip": "incident_zip",
    "incident_address": "incident_address",
    "street_name": "street_name",
    "city": "city",
    "borough": "borough",
    "community_board": "community_board",
    "council_district": "council_district",
    "latitude": "latitude",
    "longitude": "longitude",
    "submission_channel": "open_data_channel_type",
}
LINEAGE_COLUMNS = ("extracted_at", "source_filename", "source_relation")
STAGED_COLUMNS = (*PAYLOAD_KEYS, *LINEAGE_COLUMNS)

_TIMESTAMP_COLUMNS = ("created_at", "closed_at", "resolution_updated_at")
_COORDINATE_BOUNDS = {"latitude": LATITUDE_BOUNDS, "longitude": LONGITUDE_BOUNDS}
_LABEL_COLUMNS = (
    "complaint_type",
    "complaint_descriptor",
    "status",
    "submission_channel",
)

_TIE_BREAKER_COLUMNS = ("raw_data", "source_relation")


def get_version_order_columns(bronze_columns: Collection[str]) -> list[str]:
    """Return the bronze columns that determine a complaint's latest record, in order of precedence.

    File names start with the extraction date, so a late-arriving file doesn't overwrite newer data.
    Bronze data loaded by other tools may lack ``record_index``. The payload breaks any remaining ties.
    """
    order_columns = (
        "filename",
        "extracted_at",
        "record_index",
        "raw_data",
        "source_relation",
    )
    return [column for column in order_columns if column in bronze_columns]


def clean_column_expr(column: str) -> str:
    """Return the SQL expression that cleans a flattened column."""
    if column == "complaint_id":
        return f"trim({column})"
    if column == "borough":
        return placeholder_to_null(column, BOROUGH_PLACEHOLDERS, title_case)
    if column in _LABEL_COLUMNS:
        return blank_to_null(column, title_case)
    if column in _COORDINATE_BOUNDS:
        return null_if_out_of_range(column, *_COORDINATE_BOUNDS[column])
    return column if column in _TIMESTAMP_COLUMNS else blank_to_null(column)


def _extract_steps(columns: Collection[str]) -> list[Step]:
    """Return steps that extract the model columns from the payload as raw strings."""
    json_steps = parse_json_object_steps(
        "raw_data",
        [PAYLOAD_KEYS[column] for column in columns],
        "_record",
        _COORDINATE_BOUNDS,
    )
    value_exprs = alias_exprs(
        {column: f"string(_record.{PAYLOAD_KEYS[column]})" for column in columns}
    )
    return [*json_steps, Step(["* EXCEPT (_record)", *value_exprs])] if columns else []


def _cast_steps(columns: Collection[str]) -> list[Step]:
    cast_exprs = {
        column: parse_decimal(column, 18, 12)
        for column in columns
        if column in _COORDINATE_BOUNDS
    }
    cast_exprs |= {
        column: parse_timestamp(column)
        for column in columns
        if column in _TIMESTAMP_COLUMNS
    }
    return (
        [Step([f"* EXCEPT ({', '.join(cast_exprs)})", *alias_exprs(cast_exprs)])]
        if cast_exprs
        else []
    )


def _parse_steps(columns: Collection[str]) -> list[Step]:
    return [*_extract_steps(columns), *_cast_steps(columns)]


def _lineage_step(columns: Iterable[str], carry: Sequence[str] = ()) -> Step:
    return Step(
        [
            *columns,
            "extracted_at",
            "filename AS source_filename",
            "source_relation",
            *carry,
        ]
    )


def _clean_step(columns: Iterable[str], carry: Sequence[str] = ()) -> Step:
    return _lineage_step(
        alias_exprs({column: clean_column_expr(column) for column in columns}), carry
    )


def flatten_steps(columns: Collection[str] = PAYLOAD_KEYS) -> list[Step]:
    """Return the steps applied by `flatten`."""
    return [*_parse_steps(columns), _lineage_step(columns)]


def stage_source_sql(bronze_table: str, bronze_columns: Collection[str]) -> str:
    """Return SQL for the parsed input to `stage_steps`. Only records with the same id, file and load can tie."""
    extract_steps = [
        *_extract_steps(PAYLOAD_KEYS),
        Step(["*"], where="complaint_id IS NOT NULL"),
    ]
    is_wide = "record_index IS NULL" if "record_index" in bronze_columns else "true"
    return with_colocation_flag_sql(
        bronze_table,
        ["filename", "extracted_at"],
        extract_steps,
        [clean_column_expr("complaint_id")],
        is_wide,
    )


def stage_steps(bronze_columns: Collection[str]) -> list[Step]:
    """Return steps equivalent to `stage`, for a view. Only rows without a ``record_index`` need their payload."""
    order_columns = [
        column
        for column in get_version_order_columns(bronze_columns)
        if column not in _TIE_BREAKER_COLUMNS
    ]
    payload_expr = (
        "if(record_index IS NULL, raw_data, NULL)"
        if "record_index" in order_columns
        else "raw_data"
    )
    return [
        *narrow_latest_steps(
            [clean_column_expr("complaint_id")],
            order_columns,
            [payload_expr, "source_relation"],
        ),
        *_cast_steps(PAYLOAD_KEYS),
        _clean_step(PAYLOAD_KEYS),
        Step(["*"], where="created_at IS NOT NULL"),
    ]


def with_raw_columns(bronze: DataFrame, columns: Collection[str]) -> DataFrame:
    """Add the given model columns to bronze rows as raw strings."""
    return apply_steps(bronze, _extract_steps(columns))


def cast_columns(df: DataFrame) -> DataFrame:
    """Cast the columns from `with_raw_columns` to their types. Best applied after filtering or deduplication."""
    return apply_steps(df, _cast_steps(df.columns))


def extract_payload_fields(bronze: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add top-level payload fields as unmodified string columns."""
    json_steps = parse_json_object_steps("raw_data", keys, "_record")
    return apply_steps(
        bronze,
        [
            *json_steps,
            Step(["* EXCEPT (_record)", *(f"_record.`{key}`" for key in keys)]),
        ],
    )


def flatten(bronze: DataFrame, columns: Collection[str] = PAYLOAD_KEYS) -> DataFrame:
    """Return one typed, uncleaned row per bronze row. Unparseable values become null; the schema is fixed."""
    return apply_steps(bronze, flatten_steps(columns))


def clean_records(
    bronze: DataFrame, columns: Collection[str] = PAYLOAD_KEYS
) -> DataFrame:
    """Parse and clean each bronze row without deduplicating or filtering. Supports streaming DataFrames."""
    return apply_steps(bronze, [*_parse_steps(columns), _clean_step(columns)])


def get_latest_records(
    bronze: DataFrame,
    columns: Sequence[str],
    key_expr: str = "complaint_id",
    per: Sequence[str] = (),
    carry: Sequence[str] = (),
    totals: Sequence[Column] = (),
    where: str = "complaint_id IS NOT NULL",
) -> DataFrame:
    """Return the typed, uncleaned ``columns`` of each complaint's latest record, without shuffling payloads.

    ``key_expr`` is SQL for the deduplication key, and ``totals`` are aggregates over all records in each group.
    """

    def parse_records(records: DataFrame) -> DataFrame:
        key_step = Step(
            ["* EXCEPT (complaint_id)", f"{key_expr} AS complaint_id"], where
        )
        return apply_steps(records, [*_extract_steps(columns), key_step])

    order_columns = [
        column
        for column in get_version_order_columns(bronze.columns)
        if column not in _TIE_BREAKER_COLUMNS
    ]
    value_columns = [*columns, "source_relation", *carry]
    return cast_columns(
        keep_latest_narrow(
            bronze,
            parse_records,
            ["complaint_id", *per],
            order_columns,
            _TIE_BREAKER_COLUMNS,
            value_columns,
            totals,
        )
    )


def latest_complaints(
    bronze: DataFrame,
    columns: Iterable[str] = PAYLOAD_KEYS,
    per: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the cleaned latest record for each complaint id, including those without a valid ``created_at``.

    Args:
        columns: model columns to include in addition to ``complaint_id`` and ``created_at``.
        per: additional columns of ``bronze`` to include in the deduplication key.
        carry: columns of ``bronze`` to pass through unchanged.
    """
    columns = list(dict.fromkeys(["complaint_id", "created_at", *columns]))
    latest = get_latest_records(
        bronze, columns, clean_column_expr("complaint_id"), per, carry
    )
    return apply_steps(latest, [_clean_step(columns, [*per, *carry])])


def drop_undated(latest: DataFrame) -> DataFrame:
    """Drop complaints whose latest record has no valid ``created_at``, without falling back to an older record."""
    return latest.filter("created_at IS NOT NULL").selectExpr(*STAGED_COLUMNS)


def stage(bronze: DataFrame, columns: Iterable[str] = PAYLOAD_KEYS) -> DataFrame:
    """Return the cleaned latest record for each complaint, provided it has an id and a valid ``created_at``.

    Spark can't prune the keys read during JSON parsing, so pass ``columns`` when only a few are needed.
    """
    return latest_complaints(bronze, columns).filter("created_at IS NOT NULL")
