"""Strict JSON parsing.

Spark's JSON functions stop after the first complete value, so ``[1] junk`` and two concatenated
documents both appear valid. These parsers append an end marker to the input. The marker is only
parsed at its expected position if the input is exactly one JSON value.

Parsing takes two steps: ``parse_*`` does the expensive work, and ``valid_*_or_null`` references its
result several times. Store the parse result in its own column so that it is evaluated only once.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

_END_MARKER = "_end_of_document_"
_CORRUPT_RECORD_COLUMN = "_fault_in_document_"
_STRICT_JSON_OPTIONS = f"map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '{_CORRUPT_RECORD_COLUMN}')"

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
# Spark parses numbers with a fractional part or an exponent as doubles, which can change their digits.
_FLOAT_PATTERN = (
    r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?=\s*+[,\]}])"
)
_MAY_BE_A_DOUBLE = """v -> octet_length(v) < 26 AND contains(v, '.') AND NOT contains(v, ':') OR v LIKE '%Infinity"'"""
_NUMBER_MARKER = "_number_as_sent_"


def _parse_strict_json(document: str, fields: Mapping[str, str]) -> str:
    schema = ", ".join(
        f"`{name}` {sql_type}"
        for name, sql_type in {**fields, _CORRUPT_RECORD_COLUMN: "string"}.items()
    )
    return f"from_json({document}, '{schema}', {_STRICT_JSON_OPTIONS})"


def _append_end_marker(text: str) -> str:
    """Insert the end marker before the closing brace. Byte slicing is much faster than the regex fallback."""
    suffix = f"""',"{_END_MARKER}":""}}'"""
    prefix = (
        f"cast(substr(cast({text} AS binary), 1, octet_length({text}) - 1) AS string)"
    )
    fallback = rf"regexp_replace({text}, r'\}}[ \t\r\n]*\z', {suffix})"
    return f"if(endswith({text}, '}}'), concat({prefix}, {suffix}), {fallback})"


def parse_object(text: str, fields: Mapping[str, str]) -> str:
    """Parse the top-level keys in ``fields`` (name to SQL type), ignoring all others."""
    return _parse_strict_json(
        _append_end_marker(text), {**fields, _END_MARKER: "string"}
    )


def valid_object_or_null(parsed: str, text: str, fields: Mapping[str, str]) -> str:
    """Return the parsed struct if the input was a single valid, non-empty JSON object, otherwise null.

    The few records in which a string field looks like a double are reparsed with their floats quoted,
    to preserve the original digits.
    """
    value = parsed
    if string_keys := [key for key, sql_type in fields.items() if sql_type == "string"]:
        needs_reparse = f"exists(array({', '.join(f'{parsed}.`{key}`' for key in string_keys)}), {_MAY_BE_A_DOUBLE})"
        key_pattern = rf'"(?:{"|".join(map(re.escape, string_keys))})"\s*+:\s*+'
        quoted = f"""regexp_replace({text}, r'({key_pattern})({_FLOAT_PATTERN})', '$1"$2"')"""
        value = f"if({needs_reparse}, {_parse_strict_json(quoted, {**fields, _END_MARKER: 'string'})}, {parsed})"
    return f"if({parsed}.{_CORRUPT_RECORD_COLUMN} IS NULL AND {parsed}.{_END_MARKER} IS NOT NULL, {value}, NULL)"


def parse_array(text: str) -> str:
    """Parse a JSON array, reading each element as a string."""
    return _parse_strict_json(
        f"""concat('{{"{_END_MARKER}":[', {text}, ',["{_END_MARKER}"]]}}')""",
        {_END_MARKER: "array<array<string>>"},
    )


def valid_array_or_null(parsed: str) -> str:
    """Return the elements if the input was a single valid JSON array, otherwise null."""
    wrapper = f"{parsed}.{_END_MARKER}"
    return f"if({parsed}.{_CORRUPT_RECORD_COLUMN} IS NULL AND get(get({wrapper}, 1), 0) = '{_END_MARKER}', get({wrapper}, 0), NULL)"


def escape_floats(text: str) -> str:
    """Encode floats as marker-prefixed strings so that parsing preserves their digits. Valid JSON stays valid."""
    prefix_pattern = rf'\G((?:[^"\d-]++|"{_STRING_CONTENT}"|-?\d++(?![.eE]))*+)'
    return f"""regexp_replace({text}, r'{prefix_pattern}({_FLOAT_PATTERN})', '$1"{_NUMBER_MARKER}$2"')"""


def unescape_floats(text: str) -> str:
    """Restore the floats encoded by `escape_floats`."""
    restored = f"""regexp_replace({text}, r'"{_NUMBER_MARKER}([-+.0-9eE]+)"', '$1')"""
    return f"if(contains({text}, '{_NUMBER_MARKER}'), {restored}, {text})"


def may_be_altered(text: str, elements: str) -> str:
    """Check whether `parse_array` may have changed a value.

    It unquotes string elements, so a string starting with a literal or escaped brace can be mistaken for an object.
    """
    conditions = [
        f"exists({elements}, element -> startswith(element, '{{') IS NOT TRUE)",
        f"""contains({text}, '"{{')""",
        rf"""contains({text}, r'"\u007')""",
    ]
    return f"{elements} IS NOT NULL AND ({' OR '.join(conditions)})"


def parse_variant(text: str) -> str:
    """Parse any JSON value as a variant, preserving JSON types and numeric precision."""
    return f"""try_parse_json(concat('[', {text}, ',"{_END_MARKER}"]'))"""


def valid_variant_or_null(parsed: str, sql_type: str) -> str:
    """Return the value as ``sql_type`` if the input was a single valid value castable to it, otherwise null."""
    marker_found = f"try_variant_get({parsed}, '$[1]', 'string') = '{_END_MARKER}'"
    return f"if({marker_found}, try_variant_get({parsed}, '$[0]', '{sql_type}'), NULL)"


def is_provably_string(text: str, key: str) -> str:
    """Check, without parsing, that ``key`` is present and has a string value wherever it occurs."""
    return rf"""(contains({text}, '"{key}"') AND {text} NOT RLIKE r'"{key}"\s*:\s*[^"\s]')"""


def outline(text: str) -> str:
    """Strip the plain content of string fields, leaving a JSON skeleton that most records share.

    The result has the same keys and types as the input, and is valid JSON only if the input is.
    """
    return rf"""regexp_replace({text}, r'"(?<=\w"):\s*"[^"\\\x00-\x1f]*', '":"')"""


def parse_members(text: str) -> str:
    """Parse all members of a JSON object, prefixing strings with ``s`` to distinguish them from other types."""
    tagged = f"""regexp_replace({text}, r'"({_STRING_CONTENT})"', '"s$1"')"""
    document = (
        f"""concat('{{"{_END_MARKER}":[', {tagged}, ',{{"{_END_MARKER}":""}}]}}')"""
    )
    return _parse_strict_json(document, {_END_MARKER: "array<map<string, string>>"})


def member_types(parsed: str) -> str:
    """Return the distinct (``key``, JSON ``type``) pairs if the input was a single valid JSON object, otherwise null.

    Unlike variant parsing, this handles duplicate keys at any depth.
    """
    json_type = """CASE substr(coalesce(member.value, 'null'), 1, 1)
        WHEN 's' THEN 'string'
        WHEN 't' THEN 'boolean'
        WHEN 'f' THEN 'boolean'
        WHEN 'n' THEN 'null'
        WHEN '[' THEN 'array'
        WHEN '{' THEN 'object'
        ELSE 'number' END"""
    wrapper = f"{parsed}.{_END_MARKER}"
    key_and_type = f"named_struct('key', substr(member.key, 2), 'type', {json_type})"
    is_valid = f"{parsed}.{_CORRUPT_RECORD_COLUMN} IS NULL AND map_contains_key(get({wrapper}, 1), '{_END_MARKER}')"
    return f"if({is_valid}, array_distinct(transform(map_entries(get({wrapper}, 0)), member -> {key_and_type})), NULL)"
