"""Tests for the scalar functions. All malformed input is synthetic."""

from __future__ import annotations

import json
import random
from decimal import ROUND_HALF_UP, Decimal

from civicmill.functions.numeric import parse_decimal, rounded_ratio
from civicmill.functions.payload import outline
from civicmill.functions.temporal import (
    count_day_boundaries,
    elapsed_hours,
    count_hour_boundaries,
    parse_timestamp,
)
from civicmill.functions.text import (
    WORD_DELIMITERS,
    blank_to_null,
    literal,
    text_template,
    title_case,
)
from civicmill.models.staging import extract_payload_fields
from civicmill.operators.unpack import with_array_elements, with_array_length
from tests.rows import at, collect_multiset, make_df, collect_as_dict


def evaluate_sql(spark, sql, texts):
    return collect_as_dict(
        make_df(spark, "text string", [(text,) for text in texts]), "text", sql
    )


def test_title_case_capitalizes_after_word_delimiters(spark):
    expected = {
        "HEAT/HOT WATER": "Heat/Hot Water",
        "OWNER'S a_b (x) 3RD": "Owner's A_B (X) 3rd",
        "ÉCLAIR\töl  a=b": "Éclair\tÖl  A=b",
        "--x": "--X",
        "": "",
        None: None,
    }
    assert evaluate_sql(spark, title_case("text"), expected) == expected


def test_title_case_matches_python_reference(spark):
    def reference_title_case(text):
        return "".join(
            char.upper() if prev_char in WORD_DELIMITERS else char.lower()
            for prev_char, char in zip(" " + text, text)
        )

    rng = random.Random(0)
    alphabet = [*map(chr, range(1, 128)), *"éÖжЖ 😀", *"aB " * 20]
    texts = {
        "".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(2_000)
    } | {"ab/" * 20_000}
    assert evaluate_sql(spark, title_case("text"), texts) == {
        text: reference_title_case(text) for text in texts
    }


def test_blank_to_null_trims_only_spaces(spark):
    expected = {" a ": "a", "\ta": "\ta", "   ": None, "": None, "\t": "\t", None: None}
    assert evaluate_sql(spark, blank_to_null("text"), expected) == expected


def test_text_template_masks_numbers_and_normalizes_whitespace(spark):
    expected = {"\tJob 12-7\n\nDONE ": "job #-# done"}
    assert evaluate_sql(spark, text_template("text"), expected) == expected


def test_literal_escapes_quotes_and_backslashes(spark):
    text = r"it's a \n \' test"
    assert spark.range(1).selectExpr(literal(text)).first()[0] == text


def test_parse_timestamp_accepts_only_naive_iso_timestamps(spark):
    valid_inputs = [
        "2026-02-03T14:05:09.250",
        "2026-02-03 14:05:09",
        "2026-02-03",
        "2026-03-08T02:30:00",
    ]
    invalid_inputs = [
        "2026",
        "2026-02-30",
        "2026-02-03T24:00:00",
        "2026-02-03T14:05:09Z",
        " 2026-02-03",
        "2026-02-03\n",
    ]
    expected = {
        **{text: at(text) for text in valid_inputs},
        **dict.fromkeys(invalid_inputs),
    }
    assert evaluate_sql(spark, parse_timestamp("text"), expected) == expected


def test_decimals_round_half_away_from_zero(spark):
    expected = {
        "40.0000000000005": Decimal("40.000000000001"),
        "-40.0000000000005": Decimal("-40.000000000001"),
        "4.07e1": Decimal("40.7"),
        **dict.fromkeys(["40,7", "1000000", "NaN", "", "1e-999999999"]),
    }
    assert evaluate_sql(spark, parse_decimal("text", 18, 12), expected) == expected


def test_rounded_ratio_avoids_double_rounding(spark):
    pairs = [
        (1, 16),
        (1, 3),
        (2, 3),
        (0, 5),
        (10**15 - 1, 2 * 10**18),
        (10**15, 2 * 10**18),
    ]
    expected = {
        (a, b): (Decimal(100 * a) / b).quantize(Decimal("0.1"), ROUND_HALF_UP)
        for a, b in pairs
    }
    df = make_df(spark, "a bigint, b bigint", [*pairs, (1, 0)])
    assert collect_as_dict(
        df, "(a, b)", rounded_ratio("a", "b", places=1, per=100)
    ) == {**expected, (1, 0): None}


def test_durations_count_boundaries_and_ignore_daylight_saving(spark):
    expected = {
        (at("2026-01-01 23:59"), at("2026-01-02 00:14")): (1, 1, 0.25),
        (at("2026-01-01 10:01"), at("2026-01-01 10:46")): (0, 0, 0.75),
        (at("2026-03-08 01:30"), at("2026-03-08 03:30")): (2, 0, 2.0),
    }
    df = make_df(spark, "a timestamp_ntz, b timestamp_ntz", expected)
    assert (
        collect_as_dict(
            df,
            "(a, b)",
            count_hour_boundaries("a", "b"),
            count_day_boundaries("a", "b"),
            elapsed_hours("a", "b"),
        )
        == expected
    )


def test_payload_must_be_a_single_json_object(spark):
    expected = {
        r'{"k": "é\n"}': "é\n",
        ' {"k": 12345678901234567890123} ': "12345678901234567890123",
        '{"k": {"a": [true]}}': '{"a":[true]}',
        **dict.fromkeys(
            [
                '{"K": "1"}',
                '{"k": null}',
                '{"a": {"k": "1"}}',
                '[{"k": "1"}]',
                "",
                '"k"',
            ]
        ),
        **dict.fromkeys(
            [
                '{"k": "1"',
                '{"k": "1"} x',
                '{"k": "1"},{}',
                '{"k": "1",}',
                "{'k': '1'}",
                '{"k": "1"}]}',
            ]
        ),
    }
    df = make_df(spark, "raw_data string", [(text,) for text in expected])
    assert (
        collect_as_dict(extract_payload_fields(df, ["k"]), "raw_data", "k") == expected
    )


def test_json_numbers_are_preserved_verbatim(spark):
    numbers = [
        "12345678.0",
        "12345678901234567.0",
        "12345678901234568.0",
        "1.50",
        "-0.00001",
        "1e400",
        "2.5E-3",
        "7",
    ]
    payloads = {
        f'{{"note": "a\\": 1.50, \\"k\\": 2.0}}", "k" : {number} }}': number
        for number in numbers
    }
    assert (
        collect_as_dict(
            extract_payload_fields(
                make_df(spark, "raw_data string", zip(payloads)), ["k"]
            ),
            "raw_data",
            "k",
        )
        == payloads
    )
    for extra_elements in ("", ', "text"'):
        page_df = with_array_elements(
            make_df(
                spark, "text string", [(f"[{', '.join(payloads)}{extra_elements}]",)]
            ),
            "text",
            "items",
        )
        parsed_items = [
            json.loads(item, parse_float=str)
            for item in page_df.first()["items"][: len(payloads)]
        ]
        assert parsed_items == [json.loads(text, parse_float=str) for text in payloads]
    malformed = [
        '{"k": 01.5}',
        '{"k": 1.}',
        '{"k": 1.5.5}',
        '{"k": "1", 1.5: 2}',
        '{"k": 1e}',
    ]
    assert collect_multiset(
        extract_payload_fields(
            make_df(spark, "raw_data string", zip(malformed)), ["k"]
        ),
        "k",
    ) == {(None,): 5}
    malformed_pages_df = make_df(
        spark, "text string", [(f"[{text}]",) for text in malformed]
    )
    assert collect_multiset(
        with_array_elements(malformed_pages_df, "text", "items")
    ) == {(None,): 5}


def test_array_parsing_preserves_element_values(spark):
    valid_arrays = [
        "[]",
        r'[{"a": 1.50, "b": ["\u00e9\ud83d\ude00\n", {}], "c": 0.000012}]',
        '[{"a": -73.93906534400449}, {"a": [40.123456789012345678]}]',
        '[null, "text", [1], 7]',
        '["{}"]',
        r'["\u007b}"]',
        '[{"a": 1, "a": 2}, null]',
    ]
    invalid_arrays = [
        "",
        "{}",
        "[{}",
        "[{}] x",
        "[{}][{}]",
        "[{}],[{}]",
        "[1,]",
        "null",
    ]
    df = make_df(
        spark,
        "text string, content string",
        [(text, text) for text in valid_arrays + invalid_arrays],
    )
    actual = collect_as_dict(
        with_array_elements(df, "content", "items"), "text", "items"
    )
    for text in valid_arrays:
        assert [
            json.loads(item, parse_float=Decimal) for item in actual[text]
        ] == json.loads(text, parse_float=Decimal)
    assert [actual[text] for text in invalid_arrays] == [None] * len(invalid_arrays)
    expected_lengths = {
        text: None if items is None else len(items) for text, items in actual.items()
    }
    assert (
        collect_as_dict(with_array_length(df, "content", "length"), "text", "length")
        == expected_lengths
    )


def corrupted_payloads():
    """Generate JSON records with up to two mutations: character deletion, insertion, substitution or truncation."""
    rng, payloads = random.Random(1), set()
    while len(payloads) < 3_000:
        record = {
            "n": [":", "a"],
            "k": rng.choice(["v", 'a":"b', "é\\", "}", ""]),
            ":": {"k": "x"},
            "t": True,
        }
        text = (
            json.dumps(
                record,
                indent=rng.choice([None, 1]),
                separators=rng.choice([None, (",", ":")]),
            )
            + " "
        )
        for position in rng.sample(range(len(text)), rng.randrange(3)):
            suffix = rng.choice([text[position:], text[position + 1 :]] * 5 + [""])
            text = text[:position] + rng.choice(["", *"{}[]\":,\\'\n x"]) + suffix
        payloads.add(text.removesuffix(" "))
    return payloads


def parse_json_object(text):
    try:
        value = json.loads(text)
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def test_corrupted_payload_handling_matches_strict_json_parser(spark):
    expected = {text: parse_json_object(text).get("k") for text in corrupted_payloads()}
    assert (
        collect_as_dict(
            extract_payload_fields(
                make_df(spark, "raw_data string", zip(expected)), ["k"]
            ),
            "raw_data",
            "k",
        )
        == expected
    )


def test_corrupted_array_handling_matches_strict_json_parser(spark):
    def reference_array_length(text):
        try:
            return len(json.loads(text))
        except ValueError:
            return None

    expected = {
        text: reference_array_length(text)
        for text in (f"[{payload}, 1]" for payload in corrupted_payloads())
    }
    arrays_df = make_df(spark, "text string", zip(expected))
    assert (
        collect_as_dict(
            with_array_length(arrays_df, "text", "length"), "text", "length"
        )
        == expected
    )


def test_outline_preserves_keys_types_and_syntax_errors(spark):
    def get_field_types(text):
        return {key: type(value) for key, value in parse_json_object(text).items()}

    for text, payload_outline in evaluate_sql(
        spark, outline("text"), corrupted_payloads()
    ).items():
        assert get_field_types(payload_outline) == get_field_types(text), text
