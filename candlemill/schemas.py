"""Column names and schemas of the tables shared between jobs."""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, DecimalType, DoubleType, StructField, StructType

from candlemill.functions.rounding import decimal_cast_sql

BAR_KEY = ["ticker", "trade_date"]
LAYER_KEY = ["company", "trade_date"]
PRICES = ["open_price", "high_price", "low_price", "close_price", "adj_close"]
BAR_VALUES = [*PRICES, "volume"]
LONG_INDICATORS = ["high_52w", "low_52w", "sma_50", "sma_200"]

RAW_VALUES_SCHEMA = """
    open_price double, high_price double, low_price double, close_price double,
    adj_close double, volume bigint"""

TYPED_VALUES_SCHEMA = """
    open_price decimal(38,2), high_price decimal(38,2), low_price decimal(38,2),
    close_price decimal(38,2), adj_close decimal(38,2), volume decimal(38,0)"""

UPDATES_SCHEMA = f"""
    update_id bigint, ticker string, trade_date date, {RAW_VALUES_SCHEMA}, fetched_at timestamp_ntz"""
REJECTED_UPDATES_SCHEMA = f"{UPDATES_SCHEMA}, reason string"

STAGED_SCHEMA = f"""
    trade_date date, {RAW_VALUES_SCHEMA}, industry string, market_cap double,
    high_52w double, low_52w double, sma_50 double, sma_200 double"""

BRONZE_SCHEMA = f"""
    trade_date date, {TYPED_VALUES_SCHEMA}, industry string, market_cap decimal(38,0),
    high_52w decimal(38,2), low_52w decimal(38,2), sma_50 decimal(38,2), sma_200 decimal(38,2),
    company string"""

SILVER_SCHEMA = f"""
    {BRONZE_SCHEMA}, daily_change decimal(38,2), daily_pct_change decimal(38,6),
    band_sma decimal(38,6), band_stddev double, upper_band double, lower_band double,
    daily_range decimal(38,2), volatility_pct decimal(38,6)"""

# Maps column names to CSV headers, in file order.
CSV_LABELS = {
    "trade_date": "Date",
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
    "adj_close": "Adj Close",
    "volume": "Volume",
    "industry": "Industry",
    "market_cap": "Market Cap",
    "high_52w": "52-Week High",
    "low_52w": "52-Week Low",
    "sma_50": "SMA_50",
    "sma_200": "SMA_200",
    "company": "Company",
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


@cache
def fields_of(schema: str) -> tuple[StructField, ...]:
    """Parse a DDL schema and return its fields in order."""
    return tuple(StructType.fromDDL(schema))


def project_schema(schema: str, columns: Iterable[str]) -> str:
    """Return a DDL schema containing only the given columns of ``schema``."""
    column_types = {
        field.name: field.dataType.simpleString() for field in fields_of(schema)
    }
    return ", ".join(f"{name} {column_types[name]}" for name in columns)


def conform_to_schema(
    df: DataFrame, schema: str, table_name: str = "The input"
) -> DataFrame:
    """Select, order and cast columns to match a DDL schema.

    Casts to decimal round half-up; NaN and values that overflow become null. Missing columns raise
    ``MissingColumnsError``, with ``table_name`` identifying the DataFrame in the message.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    missing = [
        field.name for field in fields_of(schema) if field.name not in source_types
    ]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )
    return df.selectExpr(
        *[_cast_sql(field, source_types[field.name]) for field in fields_of(schema)]
    )


def _cast_sql(field: StructField, source_type: DataType) -> str:
    name, target_type = field.name, field.dataType
    if source_type == target_type:
        return name
    if not isinstance(target_type, DecimalType):
        return f"cast({name} AS {target_type.simpleString()}) AS {name}"
    if source_type == DoubleType() and target_type.precision == 38:
        return f"{decimal_cast_sql(name, target_type.scale)} AS {name}"
    return f"try_cast({name} AS {target_type.simpleString()}) AS {name}"
