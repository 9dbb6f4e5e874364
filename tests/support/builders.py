"""Builders for synthetic reports, table rows and buckets."""

import csv
import io
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from gaugebook.layout import RIG_HEADERS
from gaugebook.schema import REPORT_COLUMNS
from gaugebook.sources.lab import SCHEMAS

_DEFAULT_CELLS = (
    "1,410.5,8.2,21.4,17.1,63,7.9,03/04/2025 10:15:00,P1,E7,MD,007,0.05,48,,AB"
)
FOOTER = ({"sample": "Mean"}, {"sample": "SD"}, {"sample": "Min"}, {"sample": "Max"})


def make_timestamp(**offset: float) -> datetime:
    """Return a UTC timestamp offset from a base time shortly before DST starts in New York."""
    return datetime(2025, 3, 9, 6, tzinfo=UTC) + timedelta(**offset)


def record(sample: object = 1, **overrides: object) -> dict[str, str]:
    """Build the CSV cells of a default specimen record, with optional overrides."""
    defaults = dict(zip(REPORT_COLUMNS, _DEFAULT_CELLS.split(",")))
    return defaults | {
        name: str(cell) for name, cell in {"sample": sample, **overrides}.items()
    }


def report(
    *records: Mapping[str, str],
    columns: Sequence[str] = REPORT_COLUMNS,
    footer: Iterable[Mapping[str, str]] = FOOTER,
    delimiter: str = ",",
) -> bytes:
    """Build a CSV report file. Unknown names in `columns` are used verbatim as headers."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, delimiter=delimiter, lineterminator="\n")
    writer.writerow(["Summary table"])
    writer.writerow(RIG_HEADERS.get(name, name) for name in columns)
    writer.writerows(
        [cells.get(name, "") for name in columns] for cells in (*records, *footer)
    )
    return buffer.getvalue().encode()


def without(*columns: str) -> list[str]:
    """Return all report columns except the given ones."""
    return [name for name in REPORT_COLUMNS if name not in columns]


def specimen(**overrides: object) -> dict:
    """Build the results table row for the default record, with optional overrides."""
    defaults = (
        1,
        410.5,
        8.2,
        21.4,
        17.1,
        63.0,
        7.9,
        datetime(2025, 4, 3, 10, 15),
        "P1",
        "E7",
        "MD",
    )
    row = dict(zip(REPORT_COLUMNS, (*defaults, "007", 0.05, 48.0, "", "AB")))
    return (
        row
        | {"source_file": "inbox/a.csv", "processed_at": make_timestamp()}
        | overrides
    )


def make_notification(event_id: int, **overrides: object) -> dict:
    """Build a default storage notification delivery, with optional overrides."""
    defaults = {
        "event_id": event_id,
        "bucket": "lab",
        "name": f"inbox/rig/{event_id}.csv",
    }
    return (
        defaults
        | {"event_time": make_timestamp(), "delivered_at": make_timestamp(days=1)}
        | overrides
    )


def make_log_record(log_id: int, kind: str = "processed", **overrides: object) -> dict:
    """Build a default ingestion log record, with optional overrides."""
    defaults = {
        "log_id": log_id,
        "logged_at": make_timestamp(),
        "run_id": 0,
        "entry_point": "event",
    }
    return defaults | {"kind": kind, "source_file": "inbox/a.csv"} | overrides


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def make_results_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table("specimen_results", rows), SCHEMAS["specimen_results"]
    )


def make_files_df(spark: SparkSession, files: Mapping[str, bytes | None]) -> DataFrame:
    contents = pa.array(files.values(), pa.binary())
    return spark.createDataFrame(
        pa.table({"source_file": list(files), "content": contents})
    )


def write_files(
    root: Path, files: Mapping[str, bytes], updated_at: datetime | None = None
) -> None:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
        if updated_at:
            os.utime(root / name, (updated_at.timestamp(), updated_at.timestamp()))


def list_file_names(root: Path) -> set[str]:
    return {
        path.relative_to(root).as_posix() for path in root.rglob("*") if path.is_file()
    }


def read_files(root: Path) -> dict[str, bytes]:
    return {name: (root / name).read_bytes() for name in list_file_names(root)}
