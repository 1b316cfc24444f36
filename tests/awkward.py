"""A small synthetic test dataset covering the edge cases that the input schemas allow.

Ids, files, locations and timestamps are sampled from small pools, so ties, chains, late files and boundary
values are common. The data is also skewed: a third of the rows share one id and one address.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LOAD_TIMES = [
    datetime(2026, 1, 5),
    datetime(2026, 2, 9, 5, 0, 0, 1),
    datetime(2026, 3, 1, 6),
    datetime(2026, 3, 7, 6),
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 3, 9),
    datetime(2026, 4, 1, 6, 0, 0, 1),
    datetime(2026, 4, 20, 5),
    datetime(2026, 4, 20, 17),
    datetime(2026, 5, 4),
]
TYPES = [
    "GAS/SMELL",
    "gas/smell ",
    "Owner's Dog",
    "pothole",
    "UNKNOWN",
    "café-bar",
    "a\tb",
    "",
    None,
]
STATUSES = [
    "Closed",
    "CLOSED",
    " resolved",
    "Open",
    "in progress",
    "Unspecified",
    "",
    None,
]
RESOLUTIONS = ["Fixed, job 12.", "FIXED,\tjob 7. ", "Sent on.", "\n"]
MALFORMED_PAYLOADS = [
    "",
    "null",
    "[]",
    '"text"',
    "17",
    '{"unique_key": "1"',
    '{"unique_key": "1"} {}',
    "{'unique_key': '1'}",
]
FILE_NAMES = [
    "",
    "a",
    "a/b",
    "a//b.json",
    "../up.json",
    "_hidden.json",
    ".dot",
    "a b+c%3A*{x}.json",
    "é" * 150,
    "z.gz",
]


def _random_timestamp(rng: random.Random) -> datetime:
    day = rng.choice(
        [
            datetime(2025, 12, 31, 22),
            datetime(2026, 3, 1),
            datetime(2026, 3, 8),
            datetime(2026, 4, 7),
        ]
    )
    return day + timedelta(
        hours=rng.choice([0, 1, 2, 3, 5, 24, 48]), microseconds=rng.choice([0, 0, 1])
    )


def _record(rng: random.Random, is_clean: bool) -> dict:
    created = _random_timestamp(rng)
    record_id = rng.randrange(400)
    record = {
        "unique_key": rng.choice(
            [str(record_id)] * 6 + ["7"] * 5 + [record_id, f" {record_id} ", " ", None]
        ),
        "created_date": rng.choice(
            [created.isoformat()] * 9
            + [str(created), str(created.date()), "2026-02-30"]
        ),
        "closed_date": rng.choice(
            [
                _random_timestamp(rng).isoformat(),
                (created + timedelta(hours=2)).isoformat(),
                "",
                "2026",
            ]
        ),
        "status": rng.choice(STATUSES if is_clean else [*STATUSES, "on-hold"]),
        "agency": rng.choice(["AA", "AA", " AA", "aa", "BB", "Unknown", "", None]),
        "complaint_type": rng.choice(TYPES),
        "borough": rng.choice(
            ["BRENNOCH", "marlowick", " n/a ", ""]
            + ([] if is_clean else ["unknown", "All", 0, []])
        ),
        "incident_address": rng.choice(
            [
                "1 Busy Row",
                "1 BUSY ROW ",
                f"{record_id % 40} Örn Way",
                "2  Wide St",
                None,
            ]
        ),
        "community_board": rng.choice(["01", "02", 3, None]),
        "resolution_description": rng.choice([*RESOLUTIONS, f"é{created:%a}"]),
        "open_data_channel_type": rng.choice(["WEB", "e-mail", "unknown", None]),
        "latitude": rng.choice(
            [
                "40.700",
                "40.701",
                40.702,
                "40.7039999999995",
                "40.706",
                "40.4",
                "41.01",
                "40,7",
            ]
        ),
        "longitude": rng.choice(
            ["-74.000", "-74.0005", "-74.002", "-73.997", "-73.7", "1e9"]
        ),
        "extra": rng.choice([True, False, 1.5, [""], {"a": ""}, None]),
    }
    if not is_clean and rng.random() < 0.03:
        record["created_date"] = "2062-01-01"
    return {key: value for key, value in record.items() if rng.random() < 0.97}


def _generate_bronze_rows(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(1500):
        loaded_at = rng.choice(LOAD_TIMES)
        day = rng.choice(
            [loaded_at, loaded_at, loaded_at, rng.choice(LOAD_TIMES)]
        ).date()
        payload = (
            json.dumps(_record(rng, loaded_at.month < 4))
            if rng.random() < 0.97
            else rng.choice(MALFORMED_PAYLOADS)
        )
        filename = (
            f"source/{day}/batch{rng.choice([0, 9000, 10000])}_{day}_05:00:00.json"
        )
        row = {
            "raw_data": payload,
            "filename": filename,
            "extracted_at": loaded_at,
            "source_relation": "S3",
        }
        reloaded_row = {**row, "extracted_at": max(loaded_at, rng.choice(LOAD_TIMES))}
        rows += [
            row,
            *rng.choice(
                [[], [], [], [row], [reloaded_row], [{**row, "source_relation": None}]]
            ),
        ]
    return rows


def _generate_json_array(rng: random.Random, is_clean: bool) -> str:
    records = [_record(rng, is_clean) for _ in range(rng.randrange(1, 9))]
    return json.dumps(
        records + rng.choice([[], [], [None, 5, '{"unique_key": "9"}', [records[0]]]]),
        indent=3,
    )


def _generate_landed_files(rng: random.Random, loaded_filename: str) -> list[dict]:
    contents = {
        name: _generate_json_array(rng, False)
        for name in [*FILE_NAMES, loaded_filename, "source/2026-02-30/x.json"]
    }
    valid_arrays = [_generate_json_array(rng, False) for _ in range(9)]
    for index, content in enumerate(
        [*MALFORMED_PAYLOADS, "[{}] x", "[{}][{}]", "[{", *valid_arrays]
    ):
        contents[f"source/2026-05-08/batch{index}_2026-05-08_05:00:00.json"] = content
    return [
        {"filename": name, "modified_at": LOAD_TIMES[4], "content": content}
        for name, content in contents.items()
    ]


def _generate_api_responses(rng: random.Random) -> list[dict]:
    rows = []
    for run_id in (-2, -1, 9, 10, 11):
        for page_offset in [*range(0, 14_000, 1_000), 2**40]:
            for attempt in rng.sample(range(5), 3):
                body = (
                    json.dumps([{}] * 5_000)
                    if run_id == 11
                    else _generate_json_array(rng, True)
                )
                rows.append(
                    {
                        "run_id": run_id,
                        "page_offset": page_offset,
                        "attempt": attempt,
                        "received_at": rng.choice(LOAD_TIMES[4:7]),
                        "outcome": rng.choice(
                            ["response"] * 4 + ["timeout", "Response"]
                        ),
                        "http_status": rng.choice([200] * 8 + [399, 400, None]),
                        "body": rng.choice([body] * 12 + ["[]", "[{}] x", "{}", None]),
                    }
                )
    return rows


def write_edge_case_inputs(folder: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    bronze = _generate_bronze_rows(rng)
    borough_columns = (
        "borough_name",
        "borough_code",
        "county_name",
        "population_2020",
        "area_sq_mi",
    )
    boroughs = [
        ("Brennoch", "BR", "North", 1_001, Decimal("2.00")),
        ("Marlowick", "BR", "South", 0, Decimal("0.00")),
        ("Unknown", "XX", "Nowhere", 5, Decimal("1000.50")),
        ("Unseen", "US", "West", 5, None),
    ]
    type_columns = ("complaint_type", "category", "is_quality_of_life", "is_emergency")
    types = [
        ("Gas/Smell", "Utilities", False, True),
        ("Owner's Dog", "Other", True, False),
        ("Unknown", "Mystery", True, True),
        ("pothole", "Roads", False, False),
    ]
    tables = {
        "complaints_raw": bronze,
        "landed_files": _generate_landed_files(rng, bronze[0]["filename"]),
        "api_responses": _generate_api_responses(rng),
        "borough_lookup": [
            dict(zip(borough_columns, row, strict=True)) for row in boroughs
        ],
        "complaint_type_lookup": [
            dict(zip(type_columns, row, strict=True)) for row in types
        ],
        "lookup_files": [{"lookup_name": "notes", "content": "nothing to load"}],
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows)
        fields = [
            f.with_type(pa.int32()) if f.name in ("attempt", "http_status") else f
            for f in table.schema
        ]
        pq.write_table(table.cast(pa.schema(fields)), folder / f"{name}.parquet")
