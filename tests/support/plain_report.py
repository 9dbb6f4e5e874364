"""Pure-Python, character-by-character reference parser used to verify the Spark report parser."""

import re
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from functools import cache

from gaugebook.layout import RIG_HEADERS
from gaugebook.schema import MEASUREMENT_COLUMNS, REPORT_COLUMNS, TEXT_COLUMNS

_WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)
_DATE_FORMATS = {"iso": "%Y-%m-%d", "month_first": "%m/%d/%Y", "day_first": "%d/%m/%Y"}
_TIME_FORMATS = {"": 0, " %H:%M": 2, " %H:%M:%S": 3, "T%H:%M": 2, "T%H:%M:%S": 3}


@dataclass(frozen=True)
class TimestampFormat:
    """A timestamp format, defined by its date field order and time pattern."""

    order: str
    time: str

    def read(self, cell: str) -> datetime | None:
        pattern = _DATE_FORMATS[self.order] + self.time
        regex = re.sub("%.", "[0-9]{1,2}", pattern.replace("%Y", "[0-9]{4}"))
        try:
            return (
                datetime.strptime(cell, pattern) if re.fullmatch(regex, cell) else None
            )
        except ValueError:
            return None

    @property
    def time_fields(self) -> int:
        return _TIME_FORMATS[self.time]


TIMESTAMP_FORMATS = [
    TimestampFormat(o, t)
    for o in _DATE_FORMATS
    for t in _TIME_FORMATS
    if o == "iso" or not t.startswith("T")
]
STRICT_FORMAT = TimestampFormat("day_first", " %H:%M:%S")


def detect_timestamp_format(cell: str | None) -> TimestampFormat | None:
    return next((fmt for fmt in TIMESTAMP_FORMATS if cell and fmt.read(cell)), None)


def strip_whitespace(text: str) -> str:
    return text.strip(_WHITESPACE)


def number(cell: str | None) -> Decimal | None:
    if cell is None or not cell.isascii():
        return None
    if re.fullmatch("[+-]?inf(inity)?", cell.lower()):
        return Decimal(cell)
    stripped = cell.strip(" \t\n\r\f\v")
    return (
        Decimal(stripped)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", stripped)
        else None
    )


def split_csv(text: str) -> list[list[str]] | None:
    """Split CSV text into records, or return None if a quoted field is unterminated."""
    records = []
    cells = []
    cell = ""
    raw_record = ""
    state = "start"
    for char in text + "\n":
        raw_record += char
        if state == "quoted":
            cell, state = (cell, "closed") if char == '"' else (cell + char, "quoted")
        elif char == '"' and state in ("start", "closed"):
            cell = cell + '"' * (state == "closed")
            state = "quoted"
        elif char in ",\n":
            cells, cell, state = [*cells, cell], "", "start"
            if char == "\n":
                records += [cells] if raw_record.strip(" \t\n") else []
                cells, raw_record = [], ""
        else:
            cell, state = cell + char, "plain"
    return None if state == "quoted" else records


class ReferenceReport:
    """A parsed report: its header, records padded to the header width, and each record's role."""

    def __init__(self, content: bytes | None) -> None:
        self.header, self.records, self.roles = [], [], []
        lines = (content or b"").decode("utf-8", "replace").splitlines()
        table = split_csv("\n".join(lines[1:]))
        if content is None:
            self.syntax_error = "READ_FAILED"
        elif len(lines) < 3:
            self.syntax_error = "TOO_SHORT"
        elif not table or max(map(len, table)) > len(table[0]):
            self.syntax_error = "MALFORMED_CSV"
        else:
            self.syntax_error, self.header = None, table[0]
            self.records = [
                cells + [""] * (len(table[0]) - len(cells)) for cells in table[1:]
            ]
        if "Sample" in self.header:
            for record in self.records:
                self.roles.append(self._role(record))
        self.body = self.with_role("specimen", "no_sample")
        self.times = [time for time in map(self._recorded_time, self.body) if time]

    def cell(self, record: list[str], column: str) -> str | None:
        header = RIG_HEADERS[column]
        return record[self.header.index(header)] if header in self.header else None

    def with_role(self, *roles: str) -> list[list[str]]:
        return [
            record for record, role in zip(self.records, self.roles) if role in roles
        ]

    def error(self, strict: bool = True) -> str | None:
        samples = [
            number(self.cell(record, "sample")) for record in self.with_role("specimen")
        ]
        checks = {
            "NO_SAMPLE_COLUMN": "Sample" not in self.header,
            "NO_FOOTER": "footer" not in self.roles,
            "NO_DATA_ROWS": not self.body,
            "BAD_SAMPLE": not all(
                -(2**63) <= s < 2**63 and s == int(s) for s in samples
            ),
            "BAD_TIMESTAMP": strict and not all(map(STRICT_FORMAT.read, self.times)),
            "MISSING_TEXT_COLUMN": any(
                RIG_HEADERS[c] not in self.header for c in TEXT_COLUMNS
            ),
            "NO_VALID_SAMPLES": not samples,
        }
        return self.syntax_error or next(
            (code for code, failed in checks.items() if failed), None
        )

    def specimens(self, strict: bool = True) -> list[dict]:
        """Return the 16 report columns per specimen, or an empty list if the report is rejected."""
        if self.error(strict):
            return []
        fmt = (
            STRICT_FORMAT
            if strict
            else detect_timestamp_format(next(iter(self.times), None))
        )
        return [
            {column: self._value(record, column, fmt) for column in REPORT_COLUMNS}
            for record in self.with_role("specimen")
        ]

    def _role(self, record: list[str]) -> str:
        sample = self.cell(record, "sample")
        after_footer = self.roles and self.roles[-1] in (
            "footer",
            "lost_specimen",
            "trailer",
        )
        if strip_whitespace(sample).lower() in ("mean", "sd", "min", "max"):
            return "footer"
        if number(sample) is not None:
            return "lost_specimen" if after_footer else "specimen"
        if after_footer:
            return "trailer"
        return "no_sample" if strip_whitespace("".join(record)) else "blank"

    def _recorded_time(self, record: list[str]) -> str | None:
        cell = self.cell(record, "timestamp_start") or ""
        return (
            cell
            if strip_whitespace(cell) and cell not in "NaT nat NAT NaN nan NAN".split()
            else None
        )

    def _value(
        self, record: list[str], column: str, fmt: TimestampFormat | None
    ) -> object:
        cell = self.cell(record, column)
        if column == "sample":
            return int(number(cell))
        if column in MEASUREMENT_COLUMNS:
            return None if number(cell) is None else float(number(cell))
        if column == "timestamp_start":
            fmt = fmt or detect_timestamp_format(cell)
            return fmt.read(cell) if fmt and cell else None
        return cell if strip_whitespace(cell) else ""


read_report = cache(ReferenceReport)
