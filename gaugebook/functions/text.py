"""Text decoding and normalisation of whitespace, case and line breaks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. By default, Spark's trim removes only spaces.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Every line break but LF: CRLF, CR, VT, FF, FS, GS, RS, NEL, and the line and paragraph separators.
_NON_LF_BREAK_PATTERN = r"[\r\x0B\f\x1C\x1D\x1E\x85\x{2028}-\x{2029}](?:(?<=\r)\n)?"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    text = _to_column(text)
    is_trimmed = _starts_with_non_space(text) & _starts_with_non_space(
        F.substring(text, -1, 1)
    )
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def is_blank(text: Column | str) -> Column:
    """Return whether `text` is empty or contains only whitespace."""
    return ~_starts_with_non_space(_to_column(text)) & (
        F.ltrim(text, F.lit(WHITE_SPACE)) == ""
    )


def normalise_code(text: Column | str) -> Column:
    """Normalise a manually entered code by trimming and uppercasing it."""
    return F.upper(strip(text))


def normalise_text(text: Column | str) -> Column:
    """Trim and lowercase free text, collapsing each run of whitespace to a single space."""
    return F.lower(F.regexp_replace(strip(text), r"(?U)\s+", " "))


def normalise_header(text: Column | str) -> Column:
    """Lowercase `text` and remove all whitespace, for lenient header matching."""
    return F.lower(F.translate(text, WHITE_SPACE, ""))


def decode_utf8(content: Column) -> Column:
    """Decode UTF-8 bytes, replacing each maximal invalid sequence with U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def decode_utf16(content: Column, little_endian: bool) -> Column:
    """Decode UTF-16, dropping lone surrogates and any odd last byte, which break Spark's decode."""

    def code_unit_pattern(high_byte: str) -> str:
        return f".{high_byte}" if little_endian else f"{high_byte}."

    char_pattern = (
        code_unit_pattern(r"[^\xD8-\xDF]")
        + "|"
        + code_unit_pattern(r"[\xD8-\xDB]")
        + code_unit_pattern(r"[\xDC-\xDF]")
    )
    latin1_text = F.decode(content, "ISO-8859-1")
    valid = F.regexp_replace(
        latin1_text, rf"(?s)\G((?:{char_pattern})*+).{{0,2}}", "$1"
    )
    return F.decode(
        F.encode(valid, "ISO-8859-1"), "UTF-16LE" if little_endian else "UTF-16BE"
    )


def normalise_line_breaks(text: Column | str) -> Column:
    """Convert all line breaks to LF."""
    return F.regexp_replace(text, _NON_LF_BREAK_PATTERN, "\n")


def occurrences(text: Column | str, substring: str) -> Column:
    """Count the occurrences of `substring` in `text`."""
    removed_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(substring))
    )
    return (removed_bytes / len(substring.encode())).cast("long")


def count_lines(text: Column) -> Column:
    """Count LF-delimited lines, including blank ones. A trailing newline does not add a line."""
    has_unterminated_line = (text != "") & ~text.endswith("\n")
    return occurrences(text, "\n") + has_unterminated_line.cast("long")


def _starts_with_non_space(text: Column) -> Column:
    """Check cheaply for a leading non-space ASCII character, so most values skip the slow trim."""
    return text.between("!", "~")


def _to_column(text: Column | str) -> Column:
    return F.col(text) if isinstance(text, str) else text
