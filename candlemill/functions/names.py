"""Company names, file names and industry labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.defaults import EXCHANGE_MARKER, FILE_SUFFIX, UNKNOWN_INDUSTRY


def company_name(
    ticker: Column | str = "ticker", marker: str = EXCHANGE_MARKER
) -> Column:
    """Return the ticker with every literal occurrence of the exchange marker removed."""
    return F.replace(ticker, F.lit(marker), F.lit(""))


def company_file_name(company: Column | str = "company") -> Column:
    """Return the name of a company's CSV price file."""
    return F.concat(company, F.lit(FILE_SUFFIX))


def decoded_file_name(encoded: Column) -> Column:
    """Decode a percent-encoded file name reported by Spark to its name on disk."""
    plus_escaped = F.replace(encoded, F.lit("+"), F.lit("%2B"))
    return F.when(encoded.contains("%"), F.url_decode(plus_escaped)).otherwise(encoded)


def industry_or_unknown(industry: Column | str = "industry") -> Column:
    """Return the industry, or ``UNKNOWN_INDUSTRY`` if it is null or empty."""
    return F.coalesce(F.nullif(industry, F.lit("")), F.lit(UNKNOWN_INDUSTRY))


def industry_or_null(industry: Column | str = "industry") -> Column:
    """Return the industry, or null if it is empty or ``UNKNOWN_INDUSTRY``."""
    return F.nullif(F.nullif(industry, F.lit("")), F.lit(UNKNOWN_INDUSTRY))
