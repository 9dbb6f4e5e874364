"""Split the text of a CSV file into records and cells.

Spark's CSV reader applies one header to all files and cannot distinguish empty cells from missing
ones, or records with too few cells from those with too many. Report parsing needs per-file headers
and both distinctions, so it uses array functions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All quantifiers are possessive, so matching takes linear time and constant stack for any cell.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_QUOTED_CELL_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)'


def _cell_pattern(delimiter: str) -> str:
    return rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^{delimiter}\n]*+'


def split_records(text: Column | str, delimiter: str = ",") -> Column:
    """Split CSV text with LF line breaks into an array of raw records.

    A quoted cell may span lines. Outside quotes, lines of only spaces and tabs are skipped. If a
    quote is unterminated, a single empty string replaces its record and the rest of the text.
    """
    cell = _cell_pattern(delimiter)
    blank_lines = r"(?:[ \t]*+(?:\n|\z))*+"
    record = rf'([^"\n]++|{cell}(?:{delimiter}{cell})*+)(?:\n|\z)'
    return F.regexp_extract_all(
        text, F.lit(rf"\G{blank_lines}(?!\z)(?:{record}|(?s:.++))"), 1
    )


def has_open_quote(records: Column | str) -> Column:
    """Return whether the output of `split_records` indicates an unterminated quote."""
    return F.array_contains(records, "")


def split_cells(record: Column, delimiter: str = ",") -> Column:
    """Split a record into cells, unquoting them but otherwise leaving them unchanged."""
    raw_cells = F.regexp_extract_all(
        F.concat(record, F.lit(delimiter)),
        F.lit(rf"\G({_cell_pattern(delimiter)}){delimiter}"),
        1,
    )
    return F.when(record.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(record, delimiter)
    )


def _unquote(cell: Column) -> Column:
    content = F.replace(
        F.regexp_extract(cell, _QUOTED_CELL_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(cell, _QUOTED_CELL_PATTERN, 2)
    return F.when(cell.startswith('"'), F.concat(content, suffix)).otherwise(cell)
