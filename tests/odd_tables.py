"""Synthetic source tables with nulls, NaNs, ties, duplicates and malformed values."""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa

from farelake.schemas import TRIP
from tests.building import (
    INF,
    NAN,
    make_arrow_table,
    make_trip,
    utc,
    write_parquet,
    make_zone_table,
)

_INGESTION_TIMES = [
    utc(text)
    for text in (
        "2023-12-30 03:00",
        "2023-12-31 23:59:59.999999",
        "2024-01-01 00:00",
        "2024-01-31 03:00:00.123456",
        "2024-02-01 00:00",
        "2024-02-03 00:00",
    )
]
_PICKUP_TIMES = [
    None,
    utc("1969-12-31 23:59:59.5"),
    utc("2035-01-01 00:00"),
    *(utc("2023-12-29 22:00") + timedelta(hours=2 * step) for step in range(4)),
    *(utc("2024-01-31 00:00") + timedelta(hours=2 * step) for step in range(13)),
    utc("2024-01-31 04:00:00.000001"),
    utc("2024-02-20 12:00"),
]
_LOCATIONS = [None, -1, 0, 1, 1, 2, 3, 4, 5, 999]
_NUMBERS = [None, 0.0, -4.5, 0.25, 1.5, 2.0, 7.75, 12.0, 12.0, 30.5, 64.0, 9_000.0]
_CABS = [None, "", " ", "A", "a", "A ", "B", "C", "Ａ", "\U0001f695", 'D, "spare"']

_ZONES = [
    (1, "Quay", "Brindlequay"),
    (1, "Quay", "Brindlequay"),
    (2, "Quay", "Brindlequay"),
    (2, "Hill", None),
    (3, None, None),
    (4, " quay", "brindlequay"),
    (7, "Unused", "Öst"),
    (7, "", "Öst"),
    (0, "Nowhere", "Brindlequay"),
    (None, "Lost", "Brindlequay"),
]
_REVISED_ZONES = [
    (1, "Quay", "Brindlequay"),
    (3, None, None),
    (3, None, None),
    (5, "New", "Öst"),
]

_CSV_VALUES_BY_TYPE = {
    "int": [
        "1",
        "2",
        " 3 ",
        "+4",
        "2.0",
        "-1",
        "2.5",
        "",
        " ",
        "x",
        "2147483648",
        '"5"',
        "1e1",
    ],
    "double": [
        "1.5",
        "12",
        ".5",
        "3.",
        "1E2",
        "-2",
        "",
        "NaN",
        "1d",
        '"12,50"',
        " 7.25",
        "0x1p1",
    ],
    "timestamp": [
        "2024-01-31 23:59:59",
        "2024-02-01T00:00:00.250Z",
        " 2024-02-29 12:00:00Z ",
        "2024-02-30 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01",
        "",
    ],
    "string": ["A", " a ", "", '""', '"B, ""spare"""', '","', "Ö ", "tab\there"],
}


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    """Write all seven source tables."""
    rng = random.Random(seed)
    backfill = _generate_trips(rng, 120)
    backfill += [
        make_trip(None, file_name="3", created_on=_INGESTION_TIMES[3]),
        make_trip(0, file_name="4", created_on=_INGESTION_TIMES[4], total_amount=-1.0),
    ]
    tables = {
        "taxi_trips": make_arrow_table(_generate_trips(rng, 300), TRIP),
        "trip_feed": make_arrow_table(_generate_trips(rng, 500)),
        "trip_backfill": make_arrow_table(backfill),
        "trip_csv_files": _generate_csv_files(rng),
        "taxi_zones": make_zone_table(*_ZONES),
        "taxi_zones_revised": make_zone_table(*_REVISED_ZONES),
        "taxi_zone_editions": _make_zone_versions(),
    }
    mid_january = {"created_on": utc("2024-01-21 23:59:59.999999"), "file_name": "6"}
    late_rows = make_arrow_table(row | mid_january for row in _generate_trips(rng, 80))
    tables["trip_feed"] = pa.concat_tables([tables["trip_feed"], late_rows])
    for name, table in tables.items():
        write_parquet(folder / f"{name}.parquet", table)


def _make_zone_versions() -> pa.Table:
    """Build zone versions that take effect exactly at pickup times; one has no valid zones."""
    versions = {
        "2024-01-31 04:00:00.000001": _REVISED_ZONES,
        "2023-12-30 00:00": _ZONES,
        "2024-01-31 20:00": _ZONES[-2:],
        "2030-01-01 00:00": _ZONES,
    }
    return pa.concat_tables(
        make_zone_table(*zones).append_column(
            "valid_from", [[utc(valid_from)] * len(zones)]
        )
        for valid_from, zones in versions.items()
    )


def _generate_trips(rng: random.Random, count: int) -> list[dict]:
    def random_number() -> float | None:
        return rng.choice([NAN, INF, -INF, 1e300] if rng.random() < 0.03 else _NUMBERS)

    rows = [
        make_trip(7_000),
        make_trip(7_001, vendor_id=None, pickup_time=None, total_amount=NAN),
    ]
    while len(rows) < count:
        batch_index = rng.randrange(len(_INGESTION_TIMES))
        ingestion_metadata = {
            "created_on": _INGESTION_TIMES[batch_index],
            "file_name": str(batch_index),
        }
        trip = make_trip(
            rng.choice([*range(1, 40), 2**40]),
            vendor_id=rng.choice([None, 1, 2]),
            pickup_time=rng.choice(_PICKUP_TIMES),
            drop_time=rng.choice(_PICKUP_TIMES),
            pickup_location_id=rng.choice(_LOCATIONS),
            drop_location_id=rng.choice([*_LOCATIONS, 6]),
            cab_number=rng.choice(_CABS),
            driver_license_number=rng.choice([None, "", "A", str(rng.randrange(900))]),
            passenger_count=rng.choice([None, 0, 2]),
            ratecode_id=rng.choice([None, 1, 2, 77]),
            trip_distance=random_number(),
            total_amount=random_number(),
            tip_amount=random_number(),
        )
        if rng.random() < 0.4:
            updated_columns = rng.sample(TRIP.names[2:], rng.randrange(3))
            trip = rng.choice(rows[2:] or [trip]) | {
                name: trip[name] for name in updated_columns
            }
        rows.append(trip | ingestion_metadata)
    return rows


def _generate_csv_files(rng: random.Random) -> pa.Table:
    names = [
        "plain.csv",
        "_under.csv",
        ".dot",
        "a b+c%20d.csv",
        "ö:[x]{y}*?.csv",
        "in/side.csv",
    ]
    texts = {name: _generate_csv_text(rng) for name in names}
    texts |= {
        "again.csv": texts["plain.csv"],
        "unpacked.csv.gz": texts[".dot"],
        "empty.csv": "",
        "blank.csv": "\r\n  \n",
        "header.csv": ",".join(TRIP.names),
    }
    return pa.table(
        {
            "file_name": list(texts),
            "landed_at": [
                _INGESTION_TIMES[i % len(_INGESTION_TIMES)] for i in range(len(texts))
            ],
            "csv_text": list(texts.values()),
        }
    )


def _generate_csv_text(rng: random.Random) -> str:
    """Generate CSV text with valid ride IDs; other columns are shuffled, missing or duplicated."""
    fields = rng.sample(TRIP.fields[1:], 17)
    fields.append(rng.choice(fields))
    header_formatters = (
        str.upper,
        lambda name: name.title().replace("_", ""),
        lambda name: f'" {name}"',
    )
    lines = [
        rng.choice(["", "   "]),
        ",".join(
            [
                "Ride Id",
                *(rng.choice(header_formatters)(field.name) for field in fields),
                "Fee",
            ]
        ),
    ]
    for _ in range(40):
        cells = [
            rng.choice(_CSV_VALUES_BY_TYPE[field.dataType.simpleString()])
            for field in fields
        ]
        cells = [str(rng.randrange(1, 30)), *cells, "3000000000", "surplus"]
        lines.append(",".join(cells[: rng.choice([20, 20, 20, 20, 21, 9, 0])]))
    line_ending = rng.choice(["\n", "\r\n"])
    return line_ending.join(lines) + rng.choice(["", line_ending])
