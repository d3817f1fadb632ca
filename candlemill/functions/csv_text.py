"""Strict parsing of individual CSV lines and fields.

Spark's CSV reader maps columns by position, so it cannot union files with different headers, and it
accepts padded numbers and partial dates. Delivered files are therefore read as text lines and
parsed with these expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent null in delivered files.
NULL_TOKENS = ["", "NaN", "null", "N/A"]

_QUOTED = r'"((?:[^"]++|"")*+)"?'
_FIELD_AFTER_COMMA = rf",((?:{_QUOTED})?[^,]*+)"
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def strip_bom_and_cr(line: Column | str) -> Column:
    """Strip a leading byte-order mark and the carriage return of a CRLF line ending."""
    text = F.ltrim(line, F.lit("\ufeff"))
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. An unclosed quote runs to the end of line."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1
    )
    unquoted = F.transform(raw_fields, _unquote_field)
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))


def text_or_null(field: Column) -> Column:
    """Return the field, or null if it is one of ``NULL_TOKENS``."""
    return F.when(~field.isin(NULL_TOKENS), field)


def parse_date(text: Column) -> Column:
    """Parse a valid YYYY-MM-DD date, returning null for any other text."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_decimal(text: Column, places: int) -> Column:
    """Parse a number with optional sign and exponent as ``decimal(38, places)``, or return null."""
    # Rescaling a number such as 1e-999999999 would stall its task, and it rounds to zero anyway.
    has_exponent = text.contains("e") | text.contains("E")
    underflows = has_exponent & (F.abs(text.try_cast("double")) < 1e-40)
    number = F.when(underflows, "0").otherwise(text).try_cast(f"decimal(38,{places})")
    return F.when(text.rlike(_NUMBER), number)


def _unquote_field(field: Column) -> Column:
    unescaped = F.replace(F.regexp_extract(field, _QUOTED, 1), F.lit('""'), F.lit('"'))
    suffix = F.regexp_replace(field, rf"\A{_QUOTED}", "")
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)
