"""Parse the raw bytes of each report into a header and body of string cells."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugebook.frames import compute_once
from gaugebook.functions.csv_text import has_open_quote, split_cells, split_records
from gaugebook.functions.text import (
    count_lines,
    decode_utf8,
    is_blank,
    normalise_line_breaks,
)
from gaugebook.layout import DEFAULT_LAYOUT, ReportLayout


def decode_reports(files: DataFrame) -> DataFrame:
    """Add `text`: `content` decoded as UTF-8, with U+FFFD for invalid bytes; null if unreadable."""
    return files.withColumn("text", decode_utf8(F.col("content")))


def strip_title(reports: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Add `line_count`, remove the title from `text` and normalise line breaks to LF.

    The title is removed regardless of its content, along with any byte order mark.
    """
    split_limit = layout.title_lines + 1
    after_title = F.array_join(
        F.slice(F.split("text", "\n", split_limit), split_limit, 1), ""
    )
    return compute_once(reports, text=normalise_line_breaks("text")).withColumns(
        {"line_count": count_lines(F.col("text")), "text": after_title}
    )


def parse_reports(reports: DataFrame) -> DataFrame:
    """Split `text` into `header` and `records`, and add the `malformed` flag.

    A report is malformed if it has no header, an unclosed quote or a record wider than the header.
    Short records are not padded here; `get_cell` returns null for their missing cells.
    """
    with_records = compute_once(reports, records=split_records("text")).drop("text")
    with_cells = compute_once(
        with_records,
        records=F.transform("records", lambda record: split_cells(record)),
        malformed=(F.size("records") == 0) | has_open_quote("records"),
    )
    too_wide = F.exists("records", lambda record: F.size(record) > F.size("header"))
    return (
        with_cells.withColumn("header", F.get("records", 0))
        .withColumn("malformed", F.col("malformed") | too_wide)
        .withColumn("records", F.slice("records", 2, F.size("records")))
    )


def bind_headers(
    reports: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Add `positions`: the 1-based index of each report column in the file's header; 0 if absent.

    Duplicate headers resolve to the first occurrence. An alias is used only if the standard header
    is missing.
    """

    def find_position(column: str) -> Column:
        *preferred, fallback = (
            F.array_position("header", header) for header in layout.headers_of(column)
        )
        return (
            F.coalesce(*map(F.nullifzero, preferred), fallback)
            if preferred
            else fallback
        )

    positions = F.struct(*map(find_position, layout.columns))
    fields = ", ".join(f"{column}: int" for column in layout.columns)
    return compute_once(reports, positions=positions.cast(f"struct<{fields}>"))


def get_cell(record: Column, column: str) -> Column:
    """Return a record's cell for `column`; null if the header is absent or the record too short."""
    return F.get(record, F.expr(f"positions.{column} - 1"))


def is_footer_label(cell: Column, labels: tuple[str, ...]) -> Column:
    """Check whether a cell matches one of `labels`, ignoring case and surrounding whitespace."""
    label_pattern = "|".join(rf"\Q{label}\E" for label in labels)
    return cell.rlike(rf"(?i)\A(?U:\s*+)(?:{label_pattern})(?U:\s*+)\z")


def locate_footer(
    reports: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Add `footer_pos`: 1-based index of the first record whose sample is a footer label, or 0."""
    footer_flags = F.transform(
        "records",
        lambda record: is_footer_label(
            get_cell(record, "sample"), layout.footer_labels
        ),
    )
    return reports.withColumn("footer_pos", F.array_position(footer_flags, True))


def strip_footer(reports: DataFrame) -> DataFrame:
    """Add `body`: the records before the footer, or all records if there is no footer."""
    body_length = F.expr("int(if(footer_pos > 0, footer_pos - 1, size(records)))")
    return reports.withColumn("body", F.slice("records", 1, body_length))


def normalize_blanks(reports: DataFrame) -> DataFrame:
    """Replace whitespace-only cells of `body` with empty strings. Other cells are not trimmed."""

    def normalize_record(record: Column) -> Column:
        normalized = F.transform(
            record, lambda cell: F.when(is_blank(cell), "").otherwise(cell)
        )
        has_whitespace_cell = F.exists(
            record, lambda cell: is_blank(cell) & (cell != "")
        )
        return F.when(has_whitespace_cell, normalized).otherwise(record)

    return reports.withColumn("body", F.transform("body", normalize_record))


def drop_blank_rows(reports: DataFrame) -> DataFrame:
    """Drop records of `body` in which every cell is empty, counting cells under unknown headers."""
    return reports.withColumn(
        "body",
        F.filter("body", lambda record: F.exists(record, lambda cell: cell != "")),
    )


def read_records(files: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Decode and parse each file, then locate its columns and footer."""
    return (
        decode_reports(files)
        .transform(strip_title, layout)
        .transform(parse_reports)
        .transform(bind_headers, layout)
        .transform(locate_footer, layout)
    )


def clean_body(reports: DataFrame) -> DataFrame:
    """Add `body`, with the footer and blank records removed."""
    return strip_footer(reports).transform(normalize_blanks).transform(drop_blank_rows)
