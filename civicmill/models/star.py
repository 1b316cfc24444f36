"""The star schema: two dimension tables and the complaint fact table."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from civicmill.functions.numeric import rounded_ratio
from civicmill.functions.temporal import Clock, as_of_to_sql, timestamp_literal
from civicmill.functions.text import surrogate_key
from civicmill.models.schemas import DIM_BOROUGH_SCHEMA, DIM_TYPE_SCHEMA, FACT_SCHEMA
from civicmill.operators.dimensions import UNKNOWN, Dimension, coalesce_unknown
from civicmill.operators.joins import join_lookup
from civicmill.quality.declared import DeclaredSchema

_DEFAULT_TYPE_ATTRIBUTES = {
    "category": "Other",
    "is_quality_of_life": False,
    "is_emergency": False,
}

BOROUGH = Dimension(
    "borough",
    "borough_name",
    "borough_sk",
    unknown={"borough_code": "UN", "county_name": UNKNOWN},
)
COMPLAINT_TYPE = Dimension(
    "complaint_type",
    "complaint_type",
    "complaint_type_sk",
    unknown=_DEFAULT_TYPE_ATTRIBUTES,
    defaults=_DEFAULT_TYPE_ATTRIBUTES,
)


class Lookups(NamedTuple):
    """Curated lookup tables for boroughs and complaint types."""

    boroughs: DataFrame
    types: DataFrame


class Dimensions(NamedTuple):
    boroughs: DataFrame
    types: DataFrame


def borough_dimension(
    staged: DataFrame, lookup: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the dimension of observed boroughs plus Unknown. Density is computed from the unrounded area."""
    density_expr = (
        f"if(area_sq_mi > 0, {rounded_ratio('population_2020', 'area_sq_mi')}, NULL)"
    )
    derived_columns = {
        "population_density_per_sq_mi": expr(density_expr),
        "area_sq_mi": F.round("area_sq_mi"),
        "dim_loaded_at": expr(timestamp_literal(as_of)),
    }
    return DIM_BOROUGH_SCHEMA.pick(
        BOROUGH.build(staged, lookup).withColumns(derived_columns)
    )


def type_dimension(staged: DataFrame, lookup: DataFrame, as_of: datetime) -> DataFrame:
    """Build the dimension of observed complaint types plus Unknown. Types not in the lookup get category Other."""
    members = COMPLAINT_TYPE.build(staged, lookup)
    return DIM_TYPE_SCHEMA.pick(
        members.withColumn("dim_loaded_at", expr(timestamp_literal(as_of)))
    )


def build_fact_rows(
    enriched: DataFrame,
    dimensions: Dimensions,
    as_of: Clock,
    schema: DeclaredSchema = FACT_SCHEMA,
) -> DataFrame:
    """Build one fact row per enriched complaint. ``schema`` may declare any of the enriched columns."""
    keyed = COMPLAINT_TYPE.assign_keys(
        BOROUGH.assign_keys(enriched, dimensions.boroughs), dimensions.types
    )
    return schema.pick(_with_key_and_load_time(keyed, as_of))


def build_fact_with_derived_keys(enriched: DataFrame, as_of: Clock) -> DataFrame:
    """Build fact rows without joining dimensions, limited to the columns available from ``enriched``.

    Equivalent to `build_fact_rows` with dimensions built from the same complaints: every value then has a
    dimension member, whose surrogate key can be derived from its natural key.
    """
    foreign_keys = {
        dimension.key: expr(dimension.key_of(dimension.source))
        for dimension in (BOROUGH, COMPLAINT_TYPE)
    }
    fact = _with_key_and_load_time(enriched.withColumns(foreign_keys), as_of)
    return FACT_SCHEMA.only(
        *(name for name in FACT_SCHEMA.columns if name in fact.columns)
    ).pick(fact)


def _with_key_and_load_time(df: DataFrame, as_of: Clock) -> DataFrame:
    key_expr = surrogate_key("complaint_id")
    return df.selectExpr(
        "*", f"{key_expr} AS complaint_sk", f"{as_of_to_sql(as_of)} AS fct_loaded_at"
    )


def join_dimensions(fact: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Join fact rows to the dimensions to add the borough name and the complaint type, category and flags.

    Fact rows without a matching dimension row are dropped.
    """
    boroughs = dimensions.boroughs.select(BOROUGH.key, BOROUGH.member)
    types = dimensions.types.select(
        COMPLAINT_TYPE.key, COMPLAINT_TYPE.member, *_DEFAULT_TYPE_ATTRIBUTES
    )
    return join_lookup(
        join_lookup(fact, boroughs, BOROUGH.key, "inner"),
        types,
        COMPLAINT_TYPE.key,
        "inner",
    )


def denormalize_complaints(enriched: DataFrame, type_lookup: DataFrame) -> DataFrame:
    """Return the equivalent of `join_dimensions` on a fresh star schema, in one pass and without building it."""
    denormalized = COMPLAINT_TYPE.describe(enriched, type_lookup)
    if BOROUGH.source not in enriched.columns:
        return denormalized
    return denormalized.withColumn(BOROUGH.member, coalesce_unknown(BOROUGH.source))
