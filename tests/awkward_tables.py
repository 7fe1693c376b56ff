"""Small input tables covering edge cases. All rows, including the corrupt ones, are synthetic."""

import hashlib
import random
from datetime import date, timedelta

from meterlake.sources import inputs
from tests.builders import (
    CSV_HEADER,
    DAY,
    HALF_HOUR,
    at,
    make_message_body,
    reading,
    make_reading_series,
)

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_IDS = [
    "",
    " padded ",
    "em00001",
    'EM00002, flat "B"',
    "tab\tand\nbreak",
    "Ａ",
    "\U0001f50c",
]

EDGE_CASE_TIMESTAMPS = [
    "2024-03-10 02:30:00",
    "2024-02-29T23:59",
    "20240301",
    "20240301T10:30+01:00",
    " 2024-03-01 10:30:15.9999999Z\xa0",
    "2024-03-01 10:30-05:00",
    "2023-02-29",
    "2024-05",
    "2024",
    "01/03/2024 10:30",
    "2024-03-01 24:00:00",
    "2024-03-01 10:30:60",
    "2024-03-01Z",
    "",
    None,
]
EDGE_CASE_NUMBERS = [
    "0.5",
    "\t.25 ",
    "+3.",
    "1e-3",
    "0.00005",
    "0.12344999999999999999",
    "-0",
    "-0.1",
    "Null",
    "NA",
    "inf",
    "1e999",
    "0.4d",
    "0,4",
    "1_0",
    "٣",
    "",
    None,
]

_FIELDS = b'"household_id":"A","timestamp":"2024-03-10 02:30:00"'
MALFORMED_MESSAGES = [
    None,
    b"",
    b"null",
    b"7",
    b"{}",
    b"[]",
    b"\xff\xfe",
    b"{" + _FIELDS,
    b"{" + _FIELDS + b"}",
    b"{" + _FIELDS + b',"energy_consumption":"0.5"}',
    b"{" + _FIELDS + b',"energy_consumption":NaN}',
    b"{" + _FIELDS + b',"energy_consumption":-0.5}',
    b"{" + _FIELDS + b',"energy_consumption":0.5} and more',
    b'{"household_id":"\xe2\x82","timestamp":"2024-03-10 02:30:00","energy_consumption":1}',
    b'{"household_id":"A","timestamp":"2024-02-30 00:00:00","energy_consumption":1}',
]
EDGE_CASE_MESSAGES = [
    b'{ "energy_consumption": 5e-5,\n "more": {"household_id": null}, '
    + _FIELDS
    + b" }",
    b'{"household_id":12345,"timestamp":"2024-03-10 02:30:00","energy_consumption":2}',
]


def build_edge_case_rows() -> dict[inputs.InputTable, list[tuple]]:
    """Return the edge-case rows for each input table."""
    return {
        inputs.READINGS: _build_readings(),
        inputs.MESSAGES: _build_messages(),
        inputs.EXPORT_ROWS: _build_export_rows(),
        inputs.DUMP_LINES: _build_dump_lines(),
        inputs.DUMP_FILES: _build_dump_files(),
        inputs.FORECAST_RUNS: _build_forecast_runs(),
    }


def _build_readings() -> list[tuple]:
    rng = random.Random(1)

    def sample_kwh(count: int, mean: float = 0.2) -> list[float]:
        return [round(mean * rng.uniform(0.5, 1.5), 4) for _ in range(count)]

    # Six weeks covering a leap day and the spring DST transition, with spikes, gaps and a
    # stuck-at-zero run that spans two midnights.
    values = sample_kwh(42 * 48)
    values[100], values[101], values[103], values[148], values[196] = (
        9.0,
        7.0,
        3.0,
        2.5,
        1.1,
    )
    values[300:400] = [None] * 100
    values[470:540] = [0.0] * 30 + [None] * 5 + [0.0] * 35
    rows = make_reading_series("A", "2024-02-10", HALF_HOUR, values)
    rows += make_reading_series(
        "dropping", "2023-12-20 18:00", DAY, sample_kwh(25, 16) + sample_kwh(12, 2)
    )
    rows += make_reading_series("summer", "2024-07-01 12:00", DAY, [0] * 8)
    rows += [
        reading("summer", "2024-11-03 01:30", 15),
        reading("lone", "2024-12-31 23:59:59", 5),
    ]
    for household in EDGE_CASE_IDS:
        rows += make_reading_series(
            household, "2024-02-20 07:00", DAY, sample_kwh(14) + [4] + sample_kwh(3)
        )
    # A shared ID with irregular timestamps, plus many duplicates of one of its rows.
    offsets = [timedelta(seconds=rng.randrange(40_000)) for _ in range(900)]
    rows += [
        reading("EM00000", at("2024-02-29 19:00") + offset, *sample_kwh(1))
        for offset in offsets
    ]
    rows += [rows[-1]] * 500
    # Late-arriving data: a correction, a version tie, a new month, both sides of the 7-day cutoff.
    rows += [
        reading("A", "2024-02-10 00:30", 1.5, "2025-01-20"),
        reading("A", "2024-02-10 00:30", 1.25, "2025-01-20"),
        reading("newcomer", "2024-05-05 05:00", 0.0001, "2025-01-19"),
        reading("lone", "2024-12-31 10:00", 10.0001, "2025-01-13 00:00:01"),
        reading("summer", "2024-07-01 13:00", 0, "2025-01-13 00:00:00"),
        reading("early", "2024-09-09 09:00", 1, "2024-09-01"),
    ]
    return rng.sample(rows, len(rows))


def _build_messages() -> list[tuple]:
    rng = random.Random(2)
    rows = make_reading_series(
        "A", "2024-02-29 20:00", HALF_HOUR, [0.2, 8, None, 0.25, 9.5] + [0.2] * 10
    )
    rows += make_reading_series(
        "A", "2024-03-10 01:00", HALF_HOUR, [0.12345, 0.3, 0.3, 6, 0.3]
    )
    rows += [
        reading(household, "2024-03-01 07:15:01", 12) for household in EDGE_CASE_IDS
    ]
    rows += [reading("A", "2024-02-10 00:30", kwh) for kwh in (1.5, 1.5, 0.7)]
    rows += [reading("lone", "2024-12-31 23:59:59", 5)]
    rows += [reading("EM00000", "2024-03-01 03:59:59", 0.3)] * 30
    payloads = (
        [make_message_body(*row[:3]) for row in rows]
        + MALFORMED_MESSAGES
        + EDGE_CASE_MESSAGES
    )
    rng.shuffle(payloads)
    offsets = sorted(rng.sample(range(2**33 - 150, 2**33 + 150), len(payloads)))
    return [
        (n % 3, n, at("2024-03-01") + n % 4 * DAY, b"A" if n % 5 else None, payload)
        for n, payload in zip(offsets, payloads, strict=True)
    ]


def _build_export_rows() -> list[tuple]:
    ids = [
        *EDGE_CASE_IDS,
        None,
        " ",
        "#hash",
        "back\\slash\\",
        "a\rb",
        "a\r\nb",
        "nul\0l",
        '"',
        '""',
    ]
    rows = [("A", time, "0.5") for time in EDGE_CASE_TIMESTAMPS]
    rows += [("B", "2024-03-01 10:00:00", number) for number in EDGE_CASE_NUMBERS]
    rows += [(household, "2024-03-01 10:00:00", "1") for household in ids]
    rows += [(None, None, None), tuple(CSV_HEADER.split(","))]
    spike_series = make_reading_series(
        "C", "2024-04-01 08:00", DAY, [0.1, 0.2] * 8 + [5]
    )
    rows += [
        (household, str(time), str(kwh)) for household, time, kwh, _ in spike_series
    ]
    return [(index**3 - 5, *row) for index, row in enumerate(rows)]


_DUMPS = {
    1: [
        CSV_HEADER,
        "A,2024-03-01 10:00,0.5",
        "",
        "A,2024-03-01",
        CSV_HEADER,
        "B,20240401,1,x,y",
    ],
    2: [
        'note,"KWH/hh (per half hour)",\xa0DateTime ,LCLid,LCLid',
        '"a, b", 0.25 ,2024-03-10T02:30,"flat ""B"", é",other',
        ",Null,2024-03-01 10:00:00,A",
    ],
    3: [CSV_HEADER.lower(), "A,2024-03-01 10:00:00,0.5"],
    4: [CSV_HEADER],
    5: [None, "A,2024-03-01 10:00:00,0.5"],
    6: ["", CSV_HEADER],
}


def _build_dump_lines() -> list[tuple]:
    return [
        (file_id, line_no, text)
        for file_id, lines in _DUMPS.items()
        for line_no, text in enumerate(lines, 1)
        if text is not None
    ]


def compute_digest(lines: list[str]) -> str:
    return hashlib.sha256("".join(line + "\n" for line in lines).encode()).hexdigest()


def _build_dump_files() -> list[tuple]:
    manifest = [
        (1, "north", 1, 6, compute_digest(_DUMPS[1]).upper()),
        (2, "north", 4, None, compute_digest(_DUMPS[2])),
        (3, "North", 2, 2, compute_digest(_DUMPS[1])),
        (4, "south", 3, None, None),
        (5, "south", 4, 2, None),
        (8, "south", 4, 9, None),
        (9, "south", 6, 9, None),
    ]
    return [
        (
            file_id,
            f"{file_id}.csv",
            collector,
            date(2024, 3, day),
            None,
            line_count,
            digest,
        )
        for file_id, collector, day, line_count, digest in manifest
    ]


def _build_forecast_runs() -> list[tuple]:
    runs = [
        ("A", 1, "Profile", 9.5, 9.0, "2024-02-20"),
        ("A", 1, "Profile", None, 8.0, "2024-02-25"),
        ("A", 1, "Profile", None, 8.0, "2024-02-25"),
        ("A", 2, "Profile", None, 7.0, "2024-02-25"),
        ("A", 2, "Profile", 6.123456, 7.0, "2024-02-25"),
        ("A", 2, "Profile", None, 6.5, "2024-02-25"),
        ("A", 2, "profile", None, 30.000001, "2024-03-05"),
        ("", 1, "Zeros", 0.0, 1.0, "2024-02-25"),
        ("unknown", 1, "Zeros", None, 1.0, "2024-02-25"),
    ]
    return [
        (
            household,
            date(2024, 3, day),
            model,
            actual,
            kwh,
            kwh - 1,
            kwh + 2,
            at(generated_at),
        )
        for household, day, model, actual, kwh, generated_at in runs
    ]
