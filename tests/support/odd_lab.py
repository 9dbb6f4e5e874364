"""Synthetic test data for the four lab tables, including corrupt files and edge-case rows."""

import math
from datetime import datetime, timedelta
from random import Random

from gaugebook.schema import MEASUREMENT_COLUMNS, REPORT_COLUMNS
from tests.support.builders import (
    FOOTER,
    make_timestamp,
    record,
    report,
    specimen,
    without,
)
from tests.support.plain_report import read_report

VALID_REPORT = report(
    record(1, notes='slipped, "regripped"'),
    record(
        2, youngs_modulus_mpa="n/a", timestamp_start="13/04/2025 10:21:30", notes="NA"
    ),
    {},
    record("void", timestamp_start=""),
    record("3.0", timestamp_start="", relative_humidity_pct="", notes="   "),
)

# Invalid reports for each error code, in the order the validation checks run.
REJECTED_REPORTS = {
    "READ_FAILED": [None],
    "TOO_SHORT": [b"", b"\n\n", report(footer=[])],
    "MALFORMED_CSV": [
        b"title\n\n \t\n",
        VALID_REPORT + b'5,"open',
        VALID_REPORT + b"," * 16,
    ],
    "NO_SAMPLE_COLUMN": [
        VALID_REPORT.partition(b"\n")[2],
        VALID_REPORT.replace(b"Sample,", b"Sample ,"),
    ],
    "NO_FOOTER": [
        report(record(), footer=[]),
        report(record(), footer=[{"sample": "Average"}]),
    ],
    "NO_DATA_ROWS": [report(), report({}, {"notes": "\N{NO-BREAK SPACE}"})],
    "BAD_SAMPLE": [
        report(record(1), record(bad_sample)) for bad_sample in ("1.5", "inf", 2**63)
    ],
    "BAD_TIMESTAMP": [
        report(record(1), record("x", timestamp_start="aborted")),
        report(record(1, timestamp_start="31/02/2025 10:00:00"), record(2)),
        report(record(1, timestamp_start="2025-04-03T10:15"), record(2)),
        report(
            record(1, timestamp_start="3/4/2025"), record(2, timestamp_start="5/4/2025")
        ),
    ],
    "MISSING_TEXT_COLUMN": [report(record(), columns=without("notes"))],
    "NO_VALID_SAMPLES": [report(record("x"), record(""))],
}

_STALE_FOOTER = [
    {
        "sample": "\tMAX\t",
        "break_pct": "70",
        "max_load_n": "21.4",
        "toughness_mpa": "inf",
    },
    {"sample": "sd ", "break_pct": "1.41", "max_load_n": "3"},
    {"sample": "Max", "break_pct": "65"},
    {"sample": "Mean", "break_pct": "64.01"},
    record(9),
    {"sample": "Checked by"},
]
_ACCEPTED_REPORTS = [
    VALID_REPORT,
    b"\xef\xbb\xbf" + VALID_REPORT,
    VALID_REPORT.replace(b"\n", b"\r\n"),
    VALID_REPORT.replace(b"\n", b"\r"),
    VALID_REPORT.replace(b"\n", b"\r\n", 2).replace(
        b"regripped", b"45 \xb5m\r\nsee photo"
    ),
    VALID_REPORT.replace(b",NA,AB", b"").rstrip(),
    report(record(1), record(1), columns=REPORT_COLUMNS[::-1]),
    report(record(1), columns=[*REPORT_COLUMNS, "Width", "", "", "Sample"]),
    report(record(1), {"Width": "15"}, columns=[*without("toughness_mpa"), "Width"]),
    report(record(1), columns=[*without("timestamp_start"), "timestamp -  START"]),
    report(
        record(1),
        record(2, break_pct=65),
        record(3, break_pct="inf"),
        footer=_STALE_FOOTER,
    ),
    report(
        *(
            record(1, break_pct=cell)
            for cell in ("1d", "NaN", "1,234", " 7 ", "1d", " n/a")
        )
    ),
    report(
        record("x", timestamp_start="14/4/2025 9:5:7"), record(2), footer=FOOTER[:1]
    ),
    report(
        record(1, timestamp_start="NaT"),
        record(2, timestamp_start="09/03/2025 02:30:00"),
    ),
    report(
        record(1, timestamp_start="04/04/2025 10:15:00", max_stress_mpa=900), record(2)
    ),
]


def bucket_objects() -> list[dict]:
    contents = [
        *_ACCEPTED_REPORTS,
        *(content for group in REJECTED_REPORTS.values() for content in group),
    ]
    contents += [
        VALID_REPORT.decode().encode("utf-16"),
        report(record(), delimiter=";"),
    ]
    files = {
        f"inbox/rig-{i % 3}/r{i}.csv": content for i, content in enumerate(contents)
    }
    files |= {
        f"processed/p{i}.csv": content for i, content in enumerate(contents[5:32:2])
    }
    files |= {f"failed/f{i}.CSV": content for i, content in enumerate(contents[::3])}
    edge_case_names = [
        *(
            "inbox/_hidden.csv",
            "inbox/.dot/.a.csv",
            "inbox/a b+c%20#[1].Csv",
            "inbox/.csv",
        ),
        *(
            "inbox/a/b/c/d/e/same.csv",
            "inbox/rig-1/same.csv",
            "inbox/p1.csv",
            "inbox/é.csv",
        ),
        *("processed/deep/p1.csv", "Inbox/a.csv", "inbox-old/a.csv", "inbox/a.csv.tmp"),
    ]
    files |= dict.fromkeys(edge_case_names, VALID_REPORT) | {
        "inbox/new folder/": b"",
        "failed/x/y.csv": b"",
    }
    return [
        {
            "name": name,
            "updated_at": make_timestamp(hours=index % 5),
            "content": content,
        }
        for index, (name, content) in enumerate(files.items())
    ]


def specimen_results() -> list[dict]:
    rng = Random(1)
    rows = [row for number in range(130) for row in _generate_file_loads(rng, number)]
    rows += [
        specimen(sample=sample, source_file="wide.csv", pellet_id="", extrusion_id="")
        for sample in (
            -(2**63),
            -2,
            0,
            2**21 - 1,
            2**21,
            2**21 + 2,
            2**42 + 1,
            2**63 - 1,
        )
    ]
    for i in range(36):
        tested_at = datetime(2025, 3, 9, 1, 30) + timedelta(
            days=i // 6 * 45, minutes=30 * (i % 6)
        )
        constant_strength = {
            "pellet_id": "FLAT",
            "extrusion_id": f"FLAT{i % 2}",
            "max_stress_mpa": 0.1,
        }
        conditions = {
            "test_direction": "TD" if i % 6 < 2 else "MD",
            "relative_humidity_pct": i + 0.0,
        }
        rows.append(
            specimen(
                sample=i, timestamp_start=tested_at, **constant_strength, **conditions
            )
        )
    for index, file in enumerate(bucket_objects()):
        name = (
            file["name"]
            .replace("processed/", "inbox/old/")
            .replace("failed/", "inbox/old/")
        )
        loaded_rows = read_report(file["content"]).specimens(strict=False)[
            index % 3 == 0 :
        ]
        for hours in ([], [2], [2], [1, 3, 3])[index % 4]:
            lineage = {"source_file": name, "processed_at": make_timestamp(hours=hours)}
            rows += [row | lineage for row in loaded_rows]
    rng.shuffle(rows)
    return rows


def _generate_file_loads(rng: Random, number: int) -> list[dict]:
    pellet = rng.choice([1, 1, 1, 1, 2, 2, 3, 4, 5, 6])
    extrusion = rng.randrange(4)
    start = datetime(2025, 1, 28, 23) + timedelta(
        days=rng.randrange(120), hours=number % 3
    )
    initials = rng.choice(["AB", "ab ", "CD", "EF", "GH", "\N{NO-BREAK SPACE}cd", ""])
    raw_pellet_id = rng.choice(
        [f"P{pellet}"] * 12 + [f"p{pellet} ", f"P{pellet}\U0001f600", "P", ""]
    )
    rows = []
    for sample in rng.sample(range(1, 14), 10):
        is_md = rng.random() < 0.6
        scale = (
            (1.15 if is_md else 1.0)
            * (1 + extrusion / 10)
            * (0.8 if start.month == 5 else 1.0)
        )
        strength = 10 * pellet * scale * rng.lognormvariate(0, 0.05)
        elongation = 200 / pellet / scale * rng.lognormvariate(0, 0.1)
        row = specimen(
            sample=sample,
            youngs_modulus_mpa=300 * pellet * scale * rng.lognormvariate(0, 0.07),
            offset_yield_mpa=strength * rng.uniform(0.4, 0.6),
            max_load_n=float(rng.randrange(20, 24)),
            max_stress_mpa=strength * rng.choice([1] * 30 + [0.4, 10]),
            break_pct=elongation,
            toughness_mpa=strength * elongation / 100 * rng.uniform(0.5, 0.55),
            timestamp_start=rng.choice(
                [start + timedelta(minutes=15 * sample)] * 15 + [None]
            ),
            pellet_id=raw_pellet_id,
            extrusion_id=rng.choice(
                [f"E{pellet}{extrusion}"] * 20 + [f" e{pellet}{extrusion}", "E10", ""]
            ),
            test_direction=rng.choice(
                ["MD", "md\t"] * 5 + ["M"] if is_md else ["TD"] * 9 + [""]
            ),
            relative_humidity_pct=float(rng.choice([0, 35, 50, 62, 100, 480])),
            notes=rng.choice(
                [""] * 5 + ["ok", " OK", "Edge \n nick", "null", " ", f"at {number}"]
            ),
            user_initials=initials,
            source_file=f"inbox/rig-{number % 4}/s{number % 50 if number % 3 else 0}.csv",
            processed_at=make_timestamp(
                days=number // 2, hours=-6 - number % 2, microseconds=number % 2
            ),
        )
        if rng.random() < 0.2:
            edge_values = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.5]
            row[rng.choice(MEASUREMENT_COLUMNS)] = rng.choice(edge_values)
        rows += [row] * rng.choice([1] * 9 + [2])
    if number % 7 == 0:
        amended_rows = [row | {"notes": "retest"} for row in rows[:2]] + rows[4:]
        for days, load in enumerate([rows[::-1], amended_rows, list(rows)], 70):
            rows += [
                row | {"processed_at": make_timestamp(days=days, seconds=number)}
                for row in load
            ]
    if number % 11 == 0:
        for offset in range(6):
            overrides = {"source_file": f"chain{number}-{offset * 5 % 6}.csv"}
            rows += [row | overrides for row in rows[offset : offset + 2]]
    return rows


def arrival_events() -> list[dict]:
    rng = Random(2)
    names = [file["name"] for file in bucket_objects()][3:] + [
        "inbox/gone.csv",
        "",
        None,
    ]
    rows = []
    for event_id in range(260):
        seconds = rng.choice([60, 100, 300]) * rng.randrange(50)
        event = {
            "event_id": event_id % 250,
            "bucket": rng.choice(["lab"] * 9 + ["lab-staging", "", None]),
            "name": rng.choice(names),
            "event_time": make_timestamp(
                seconds=seconds, microseconds=rng.choice([0, 0, 0, 1])
            ),
        }
        for delay_seconds in rng.choices(
            [1, 600, 601, 400_000], k=rng.choice([1, 1, 2, 3])
        ):
            delay = timedelta(seconds=delay_seconds, milliseconds=event_id // 250)
            rows.append(event | {"delivered_at": event["event_time"] + delay})
    rng.shuffle(rows)
    return rows


def ingest_log() -> list[dict]:
    rng = Random(3)
    rows = []
    for log_id in rng.sample(range(500), 500):
        run_id = rng.choice([0, rng.randrange(120), rng.randrange(120)])
        is_backfill = run_id % 10 == 5
        other_kinds = (
            ["started", "finished"]
            if is_backfill
            else ["received", "received", "skipped"]
        )
        seconds = rng.choice([0, 0, 0.0019, 3, 600, 600.000001, 900])
        entry = {
            "log_id": log_id,
            "logged_at": make_timestamp(hours=run_id // 3 * 11, seconds=seconds),
            "run_id": run_id,
            "entry_point": "backfill" if is_backfill else "event",
            "kind": rng.choice(
                ["processed", "processed", "failed", "failed", *other_kinds]
            ),
            "source_file": rng.choice(
                [f"inbox/rig-1/s{rng.randrange(40)}.csv"] * 9 + [None]
            ),
            "rows_inserted": rng.choice([None, 10, 11]),
            "moved_to": rng.choice([None, "failed/a.csv"]),
            "error_text": rng.choice(
                [None, "", f"waited {log_id} ms\n  try 1", "refused"]
            ),
        }
        rows += [entry] * rng.choice([1, 1, 1, 2])
    unresolved_failure = {"kind": "failed", "logged_at": make_timestamp(days=40)}
    return rows + [
        rows[0] | unresolved_failure | {"log_id": 900 + offset} for offset in range(3)
    ]
