"""Strict parsing of JSON objects whose values may have any type."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: Column, keys: Sequence[str]) -> Column:
    """Parse top-level keys into a struct of variants; null unless the text is one JSON object.

    Spark stops parsing after the first complete value and ignores trailing content. To detect it,
    the text is wrapped in an array, followed by a sentinel object. The sentinel holds the text's
    digest, so the input cannot forge it, and parses intact only if there is no trailing content.
    """
    digest = F.md5(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_digest":"'), digest, F.lit('"}]'))
    fields = ", ".join(f"`{key}`: variant" for key in keys)
    parsed = F.from_json(
        wrapped, f"array<struct<{fields}, _digest: string>>", _STRICT_JSON_OPTIONS
    )
    is_fully_parsed = (F.size(parsed) == 2) & (F.get(parsed, 1)["_digest"] == digest)
    return F.when(is_fully_parsed, F.get(parsed, 0))


def json_string(value: Column) -> Column:
    """Extract a JSON string from a variant, returning null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_integer(value: Column) -> Column:
    """Extract a 64-bit JSON integer from a variant, returning null for any other type."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))
