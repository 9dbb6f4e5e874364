"""Re-parse rejected reports as leniently as possible for manual review.

Nothing is loaded or moved. Each recovered row includes its report's error code, the `repairs`
needed to parse the file, and any remaining data quality warnings for the row (`doubts`). A file
with no recoverable rows yields one row with a null `record_no` and the reason in `doubts`.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugebook.folders import materialize
from gaugebook.frames import compute_once, named_struct
from gaugebook.functions import timestamps
from gaugebook.functions.csv_text import has_open_quote, split_cells, split_records
from gaugebook.functions.numbers import is_number, to_whole_number
from gaugebook.functions.text import (
    decode_utf8,
    decode_utf16,
    normalise_header,
    strip,
    normalise_line_breaks,
)
from gaugebook.layout import DEFAULT_LAYOUT, ReportLayout
from gaugebook.operators import conversion, parsing
from gaugebook.operators.extraction import parse_and_validate_reports
from gaugebook.operators.parsing import get_cell
from gaugebook.schema import MEASUREMENT_COLUMNS, PROPERTY_COLUMNS, REPORT_COLUMNS
from gaugebook.sources import lab

DELIMITERS = ",;\t|"

# Alternative headers for each column, lowercased, with whitespace and parenthesized text removed.
HEADER_ALIASES = {
    "sample": ("specimen", "no.", "#"),
    "youngs_modulus_mpa": ("youngsmodulus", "modulus"),
    "timestamp_start": ("timestamp", "starttime"),
    "sample_thickness_mm": ("thickness",),
    "relative_humidity_pct": ("rh", "humidity"),
    "notes": ("comments", "remarks"),
    "user_initials": ("initials", "operator"),
}
FOOTER_ALIASES = (
    "average",
    "avg",
    "median",
    "std",
    "stdev",
    "std dev",
    "minimum",
    "maximum",
)


def salvage_specimens(
    files: DataFrame, layout: ReportLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Recover specimens from the files that fail strict validation."""
    validated = parse_and_validate_reports(files, layout).select(
        "source_file", "error_code", "content"
    )
    rejected = materialize(validated.where("error_code IS NOT NULL"))
    parsed = materialize(
        rejected.transform(_decode_with_utf16_detection)
        .transform(_skip_to_header, layout)
        .transform(_split_records)
        .transform(_fuzzy_match_columns, layout)
        .drop("content", "text", "lines")
    )
    recovered = materialize(_with_flags(_extract_typed_rows(parsed, layout), layout))
    reason_sql = """CASE
        WHEN content IS NULL THEN 'unreadable_file'
        WHEN length(content) = 0 THEN 'empty_file'
        WHEN header IS NULL THEN 'no_header_with_sample'
        ELSE 'no_specimens'
    END"""
    unrecoverable = (
        rejected.join(recovered, "source_file", "left_anti")
        .join(parsed.select("source_file", "header"), "source_file", "left")
        .selectExpr(
            "source_file", "error_code", "'' AS repairs", f"{reason_sql} AS doubts"
        )
    )
    return recovered.unionByName(unrecoverable, allowMissingColumns=True)


def salvage_rejected_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover specimens from the rejected reports in the inbox and in quarantine."""
    return salvage_specimens(lab.read_unarchived_reports(spark, data_dir))


def _with_flags(df: DataFrame, layout: ReportLayout) -> DataFrame:
    repair_flags = _concat_flag_names(
        utf16="is_utf16",
        header_elsewhere=f"lines_above != {layout.title_lines}",
        other_delimiter="delimiter != ','",
        closed_quote="open_quote",
        renamed_headers="renamed",
        no_footer="footer_pos = 0",
        month_first="month_first",
    )
    has_missing_columns = " OR ".join(
        f"positions.{name} = 0" for name in REPORT_COLUMNS
    )
    warning_flags = _concat_flag_names(
        no_sample="sample IS NULL",
        unreadable_time="has_time AND timestamp_start IS NULL",
        absent_columns=has_missing_columns,
        cut_off="cut_off AND record_no = record_count",
        short_record="size(record) < size(header)",
        wide_record="exists(slice(record, size(header) + 1, size(record)), cell -> cell != '')",
        below_footer="footer_pos BETWEEN 1 AND record_no",
    )
    return df.select(
        "source_file",
        "error_code",
        "record_no",
        *REPORT_COLUMNS,
        repair_flags.alias("repairs"),
        warning_flags.alias("doubts"),
    )


def _decode_with_utf16_detection(files: DataFrame) -> DataFrame:
    """Decode each file as UTF-16 if detected, and as UTF-8 otherwise.

    UTF-16 is detected from a byte order mark or the zero bytes of two leading Latin characters.
    """
    content = F.col("content")
    prefix_hex = F.hex(F.substring("content", 1, 4))
    is_utf16_le = prefix_hex.rlike("^(FFFE|..00..00)")
    is_utf16_be = prefix_hex.rlike("^(FEFF|00..00..)")
    text = (
        F.when(is_utf16_le, decode_utf16(content, little_endian=True))
        .when(is_utf16_be, decode_utf16(content, little_endian=False))
        .otherwise(decode_utf8(content))
    )
    without_bom = F.ltrim(text, F.lit("\N{BYTE ORDER MARK}"))
    return compute_once(
        files,
        text=normalise_line_breaks(without_bom),
        is_utf16=is_utf16_le | is_utf16_be,
    )


def _skip_to_header(reports: DataFrame, layout: ReportLayout) -> DataFrame:
    """Drop the lines above the one matching the most known headers, and detect its `delimiter`."""
    known_headers = F.concat(
        *(_header_aliases(column, layout) for column in layout.headers)
    )

    def count_header_matches(line: Column) -> Column:
        tokens = F.split(
            _normalize_header(
                F.translate(line, DELIMITERS + '"', "," * len(DELIMITERS))
            ),
            ",",
        )
        return F.size(F.array_intersect(tokens, known_headers))

    def delimiter_sort_key(rank: int, delimiter: str) -> Column:
        remaining_length = F.length(
            F.replace(F.get("lines", "lines_above"), F.lit(delimiter))
        )
        return named_struct(
            rest=remaining_length, rank=F.lit(rank), delimiter=F.lit(delimiter)
        )

    header_index = F.array_position("named", F.array_max("named")).cast("int") - 1
    most_frequent = F.least(
        *(delimiter_sort_key(*candidate) for candidate in enumerate(DELIMITERS))
    )
    return (
        compute_once(reports, lines=F.split("text", "\n"))
        .transform(compute_once, named=F.transform("lines", count_header_matches))
        .where("array_max(named) > 1")
        .transform(compute_once, lines_above=header_index)
        .transform(
            compute_once,
            text=F.expr("array_join(slice(lines, lines_above + 1, size(lines)), '\n')"),
            delimiter=most_frequent["delimiter"],
        )
    )


def _split_records(reports: DataFrame) -> DataFrame:
    """Split the text into `header` and `records`, repairing unclosed quotes and truncation."""

    def swap_delimiter(text: Column) -> Column:
        # Swapping the delimiter with the comma lets one CSV splitter handle every delimiter.
        pair = F.concat("delimiter", F.lit(","))
        return F.call_function("translate", text, pair, F.reverse(pair))

    def close_quote(line: Column) -> Column:
        return F.concat(
            line, F.when(has_open_quote(split_records(line)), '"').otherwise("")
        )

    def drop_truncated_cell(record: Column, index: Column) -> Column:
        # The last cell of a truncated file may be missing digits, so drop it.
        is_truncated = F.col("cut_off") & (index == F.size("records") - 1)
        return F.slice(record, 1, F.size(record) - is_truncated.cast("int"))

    # An unclosed quote would consume the rest of the file, so fall back to one record per line.
    lines = F.filter(F.split("text", "\n"), lambda line: strip(line) != "")
    records = F.when(F.col("open_quote"), F.transform(lines, close_quote)).otherwise(
        F.col("records")
    )
    cells = F.transform(
        records, lambda record: F.transform(split_cells(record), swap_delimiter)
    )
    last_width = F.size(F.try_element_at("records", F.lit(-1)))
    return (
        compute_once(reports, text=swap_delimiter(F.col("text")))
        .transform(compute_once, records=split_records("text"))
        .withColumn("open_quote", has_open_quote("records"))
        .transform(compute_once, records=cells)
        .withColumn("header", F.get("records", 0))
        .withColumn(
            "cut_off", ~F.col("text").endswith("\n") & (last_width < F.size("header"))
        )
        .transform(compute_once, records=F.transform("records", drop_truncated_cell))
        .withColumn("records", F.slice("records", 2, F.size("records")))
    )


def _fuzzy_match_columns(reports: DataFrame, layout: ReportLayout) -> DataFrame:
    """Match each column by its exact header, falling back to normalized headers and aliases."""

    def find_position(column: str) -> Column:
        exact = F.col(f"positions.{column}")
        aliases = _header_aliases(column, layout)
        alias_matches = F.transform(
            "loose_header", lambda cell: F.array_contains(aliases, cell)
        )
        return F.when(exact > 0, exact).otherwise(
            F.array_position(alias_matches, True).cast("int")
        )

    positions = named_struct(
        **{column: find_position(column) for column in layout.headers}
    )
    return (
        parsing.bind_headers(reports, layout)
        .transform(compute_once, loose_header=F.transform("header", _normalize_header))
        .transform(
            compute_once, exact_positions=F.col("positions"), positions=positions
        )
        .withColumn("renamed", F.expr("positions != exact_positions"))
        # Without a sample column, summary statistics are indistinguishable from specimen rows.
        .where("positions.sample > 0")
    )


def _extract_typed_rows(reports: DataFrame, layout: ReportLayout) -> DataFrame:
    """Return a typed row for each record with a sample number or a measured property.

    Records below the footer are included. Summary statistics are excluded.
    """
    footer_labels = layout.footer_labels + FOOTER_ALIASES

    def get_timestamp_cell(record: Column) -> Column:
        return strip(get_cell(record, "timestamp_start"))

    def count_parseable(parser: Callable[[Column], Column]) -> Column:
        return F.size(
            F.filter(
                "body", lambda record: parser(get_timestamp_cell(record)).isNotNull()
            )
        )

    is_month_first = count_parseable(timestamps.parse_month_first) > count_parseable(
        timestamps.parse_day_first
    )
    record = F.col("record")
    sample = F.coalesce(get_cell(record, "sample"), F.lit(""))
    raw_timestamp = get_timestamp_cell(record)
    non_iso_timestamp = F.when(
        F.col("month_first"), timestamps.parse_month_first(raw_timestamp)
    ).otherwise(timestamps.parse_day_first(raw_timestamp))
    normalized_decimals = {
        name: F.expr(f"if(delimiter = ',', {name}, replace({name}, ',', '.'))")
        for name in MEASUREMENT_COLUMNS
    }
    return (
        parsing.locate_footer(reports, replace(layout, footer_labels=footer_labels))
        .withColumnRenamed("records", "body")
        .transform(parsing.normalize_blanks)
        .transform(
            compute_once, record_count=F.size("body"), month_first=is_month_first
        )
        .select("*", F.posexplode_outer("body").alias("index", "record"))
        .withColumns(
            {
                "record_no": F.expr("bigint(index + 1)"),
                "sample": to_whole_number(sample),
                "has_time": timestamps.is_recorded(raw_timestamp),
                "timestamp_start": F.coalesce(
                    timestamps.parse_iso(raw_timestamp), non_iso_timestamp
                ),
            }
        )
        .transform(conversion.map_columns)
        .withColumns(normalized_decimals)
        .transform(conversion.coerce_measurements)
        .transform(conversion.keep_text_fields)
        .where(~parsing.is_footer_label(sample, footer_labels))
        .where(is_number(sample) | F.coalesce(*PROPERTY_COLUMNS).isNotNull())
    )


def _normalize_header(header: Column) -> Column:
    return normalise_header(F.regexp_replace(header, r"\([^()]*\)", ""))


def _header_aliases(column: str, layout: ReportLayout) -> Column:
    aliases = map(F.lit, HEADER_ALIASES.get(column, ()))
    return F.array(_normalize_header(F.lit(layout.headers[column])), *aliases)


def _concat_flag_names(**conditions: str) -> Column:
    """Return the comma-separated names of the conditions that evaluate to true."""
    return F.concat_ws(
        ",",
        *(F.when(F.expr(condition), name) for name, condition in conditions.items()),
    )
