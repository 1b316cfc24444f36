"""Parse and validate hand-edited CSV lookups before they replace a stored table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    from_csv,
    lit,
    posexplode_outer,
    regexp_extract_all,
)

from civicmill.functions.numeric import parse_decimal
from civicmill.functions.text import literal
from civicmill.runtime.folders import Folder

# Match one CSV record, which may span lines inside a quoted field.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
# Strict variant: a field that starts with a quote must also end with one.
_VALID_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_VALID_RECORD_PATTERN = rf"\A{_VALID_FIELD_PATTERN}(?:,{_VALID_FIELD_PATTERN})*+\z"
_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "_misshapen"}


@dataclass(frozen=True)
class LookupField:
    """A lookup column. ``reader`` is a SQL template that parses the string ``{0}``, returning null if it is invalid."""

    reader: str
    optional: bool = False


def text(max_length: int) -> LookupField:
    return LookupField(f"if(length({{0}}) <= {max_length}, {{0}}, NULL)")


def decimal(precision: int, scale: int, optional: bool = False) -> LookupField:
    """Define a decimal field that rejects values the type can't represent without rounding."""
    rounded = parse_decimal("{0}", precision, scale)
    unrounded = parse_decimal("{0}", 38, 38 - precision + scale)
    return LookupField(f"if({rounded} = {unrounded}, {rounded}, NULL)", optional)


BIGINT_FIELD = LookupField("try_cast({0} AS bigint)")
BOOLEAN_FIELD = LookupField(
    "CASE lower({0}) WHEN 'true' THEN true WHEN 'false' THEN false END"
)


@dataclass(frozen=True)
class LookupSchema:
    """The ordered columns of a lookup table. The first column is the primary key."""

    name: str
    fields: Mapping[str, LookupField]

    def parse(self, files: DataFrame) -> DataFrame:
        """Parse this lookup into one typed row per non-empty ``line`` (0 is the header), with errors in ``fault``."""
        names = list(self.fields)
        casts = {
            name: field.reader.replace("{0}", f"_csv.{name}")
            for name, field in self.fields.items()
        }
        lines = array_remove(regexp_extract_all("content", lit(_RECORD_PATTERN), 0), "")
        raw_schema = ", ".join(f"{name} string" for name in [*names, "_misshapen"])
        records = (
            files.filter(col("lookup_name") == self.name)
            .select(posexplode_outer(lines).alias("line", "_text"))
            .select(
                "line",
                "_text",
                from_csv("_text", raw_schema, _CSV_OPTIONS).alias("_csv"),
            )
            .withColumn(
                "_uses",
                count("*").over(
                    Window.partitionBy(col("line") > 0, f"_csv.{names[0]}")
                ),
            )
        )
        is_header = " AND ".join(f"_csv.{name} <=> {literal(name)}" for name in names)
        error_conditions = {
            "the file is empty": "line IS NULL",
            "misplaced quote": f"_text NOT RLIKE r'{_VALID_RECORD_PATTERN}'",
            "wrong number of fields": "_csv._misshapen IS NOT NULL",
            "wrong header": f"line = 0 AND NOT ({is_header})",
            **{
                f"bad {name}": f"line > 0 AND {casts[name]} IS NULL AND (_csv.{name} IS NOT NULL OR {not f.optional})"
                for name, f in self.fields.items()
            },
            f"repeated {names[0]}": "_uses > 1",
        }
        cases = " ".join(
            f"WHEN {condition} THEN {literal(message)}"
            for message, condition in error_conditions.items()
        )
        return records.selectExpr(
            "line", *(f"{casts[n]} AS {n}" for n in names), f"CASE {cases} END AS fault"
        )


BOROUGH_LOOKUP_SCHEMA = LookupSchema(
    "borough_lookup",
    {
        "borough_name": text(50),
        "borough_code": text(2),
        "county_name": text(50),
        "population_2020": BIGINT_FIELD,
        "area_sq_mi": decimal(6, 2, optional=True),
    },
)
TYPE_LOOKUP_SCHEMA = LookupSchema(
    "complaint_type_lookup",
    {
        "complaint_type": text(100),
        "category": text(50),
        "is_quality_of_life": BOOLEAN_FIELD,
        "is_emergency": BOOLEAN_FIELD,
    },
)


def read_lookup_files(folder: Folder) -> DataFrame:
    """Read every ``<lookup_name>.csv`` in a folder as a row of ``lookup_name`` and ``content``."""
    files = folder.spark.read.text(folder.uri, wholetext=True, pathGlobFilter="*.csv")
    return files.selectExpr(
        r"regexp_replace(_metadata.file_name, r'\.csv\z', '') AS lookup_name",
        "value AS content",
    )
