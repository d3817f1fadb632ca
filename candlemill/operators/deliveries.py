"""Parse and validate delivered CSV files whose columns vary in order and number.

Files arrive as *blocks*: a ``file_name``, that file's ``header`` line and a ``body`` of complete
data lines. Blocks are exploded into *records*: one row per data line, with the raw ``line`` and the
``layout`` of its file's header. Values are then resolved by column name.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from candlemill.functions import csv_text
from candlemill.operators.listing import company_files
from candlemill.schemas import (
    BAR_KEY,
    BAR_VALUES,
    CSV_LABELS,
    STAGED_SCHEMA,
    TYPED_VALUES_SCHEMA,
    conform_to_schema,
    fields_of,
)

# Expected columns of a delivered file, in order.
DELIVERY_COLUMNS = ["trade_date", *BAR_VALUES, "industry"]

TYPED_LINES_SCHEMA = (
    f"company string, trade_date date, {TYPED_VALUES_SCHEMA}, industry string"
)
REJECTED_LINES_SCHEMA = "file_name string, line string, reason string"

# Rejection reasons, in the order the checks are applied.
REJECTION_REASONS = ["bad_shape", "bad_date", "bad_number"]

_KNOWN_COLUMNS = list(CSV_LABELS)
_HEADER_PATTERN = r"\A(?:﻿*+\r?\n)*+([^\n]*+)"

_ACCEPTED_DATE = "if(reason IS NULL, trade_date, null)"


def archive_to_blocks(files: DataFrame) -> DataFrame:
    """Split each archived file's ``csv_text`` into a header and body, giving one block per file."""
    header = F.regexp_extract("csv_text", _HEADER_PATTERN, 1)
    body = F.regexp_replace("csv_text", _HEADER_PATTERN, "")
    return files.select("file_name", header.alias("header"), body.alias("body"))


def blocks_to_records(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one record per non-empty line. Requires ``ticker`` and ``company``."""
    blocks_with_layout = _with_header_names(blocks).withColumn(
        "layout", _layout("names")
    )
    line = F.explode(F.split("body", "\n")).alias("line")
    records = blocks_with_layout.select(
        "file_name", "ticker", "company", "layout", line
    )
    return records.withColumn("line", csv_text.strip_bom_and_cr("line")).filter(
        "line <> ''"
    )


def files_to_records(files: DataFrame, universe: DataFrame) -> DataFrame:
    """Convert one ``csv_text`` row per file into records for the companies in ``universe``."""
    listed_blocks = archive_to_blocks(files).join(company_files(universe), "file_name")
    # File sizes are skewed, so rebalance the lines across partitions before parsing.
    return blocks_to_records(listed_blocks).hint("rebalance")


def with_raw_fields(
    records: DataFrame, columns: Iterable[str] = DELIVERY_COLUMNS
) -> DataFrame:
    """Add ``columns`` as raw strings, and ``fits_header`` to flag a matching field count.

    A column missing from the file or the line is null.
    """

    def get_raw_field(name: str) -> Column:
        index_sql = f"layout.places[{_KNOWN_COLUMNS.index(name)}]"
        return csv_text.text_or_null(F.expr(f"get(fields, {index_sql})"))

    return (
        records.withColumn("fields", csv_text.split_fields(F.col("line")))
        .withColumns({name: get_raw_field(name) for name in columns})
        .withColumn("fits_header", F.expr("size(fields) = layout.width"))
        .drop("fields", "layout")
    )


def validate_records(records: DataFrame, schema: str = TYPED_LINES_SCHEMA) -> DataFrame:
    """Parse records into the columns of ``schema`` and set a rejection ``reason`` on invalid ones.

    The raw ``line`` is retained only for rejected records.
    """
    fields = [field for field in fields_of(schema) if field.name != "company"]
    scales = {
        f.name: f.dataType.scale for f in fields if isinstance(f.dataType, DecimalType)
    }
    decimals = {
        f"_{name}": csv_text.parse_decimal(F.col(name), scales[name]) for name in scales
    }
    bad_number_sql = " OR ".join(
        f"{name} IS NOT NULL AND _{name} IS NULL" for name in scales
    )
    reason = (
        F.when(~F.col("fits_header"), "bad_shape")
        .when(F.isnull("trade_date"), "bad_date")
        .when(F.expr(bad_number_sql), "bad_number")
    )
    return (
        with_raw_fields(records, [field.name for field in fields])
        .withColumns(
            {"trade_date": csv_text.parse_date(F.col("trade_date")), **decimals}
        )
        .withColumn("reason", reason)
        .withColumn("line", F.expr("if(reason IS NULL, null, line)"))
        .drop("fits_header", *scales)
        .withColumnsRenamed({f"_{name}": name for name in scales})
    )


def get_accepted_rows(
    validated_records: DataFrame, schema: str = TYPED_LINES_SCHEMA
) -> DataFrame:
    """Return the records that passed ``validate_records``, conformed to ``schema``."""
    return conform_to_schema(validated_records.filter("reason IS NULL"), schema)


def get_rejected_lines(validated_records: DataFrame) -> DataFrame:
    """Return the file name, raw line and reason of each record that failed ``validate_records``."""
    return conform_to_schema(
        validated_records.filter("reason IS NOT NULL"), REJECTED_LINES_SCHEMA
    )


def count_lines_by_file(validated_records: DataFrame, files: DataFrame) -> DataFrame:
    """Return line counts by validation result and the accepted date range for each of ``files``."""
    accepted_date = F.expr(_ACCEPTED_DATE)
    counts = validated_records.groupBy("file_name").agg(
        F.count("*").alias("data_lines"),
        *[
            F.expr(f"count_if(reason = '{reason}') AS {reason}")
            for reason in REJECTION_REASONS
        ],
        F.count(accepted_date).alias("accepted"),
        F.min(accepted_date).alias("first_date"),
        F.max(accepted_date).alias("last_date"),
    )
    return files.select("file_name").join(counts, "file_name", "left").fillna(0)


def build_header_report(headers: DataFrame) -> DataFrame:
    """Report how each file's ``header`` differs from the expected columns."""
    required = F.lit([CSV_LABELS[name] for name in DELIVERY_COLUMNS])
    names = F.coalesce("names", F.array())
    missing = F.array_except(required, names)
    status = (
        F.when(F.isnull("names"), "empty")
        .when(F.size(missing) > 0, "missing_columns")
        .when(names != required, "different_layout")
        .otherwise("ok")
    )
    return _with_header_names(headers).select(
        "file_name",
        status.alias("status"),
        F.size(names).alias("column_count"),
        missing.alias("missing_columns"),
        F.filter(names, lambda name: ~F.array_contains(required, name)).alias(
            "extra_columns"
        ),
    )


def build_staleness_report(
    files: DataFrame, validated_records: DataFrame, bars: DataFrame
) -> DataFrame:
    """Report how far each ticker's file lags the stored bars and how many close prices differ.

    ``files`` must contain every listed ticker, with a null ``size`` if its file is missing.
    """
    file_closes = (
        validated_records.groupBy(
            *BAR_KEY, F.col("close_price").cast("double").alias("file_close")
        )
        .agg(F.count_if(F.isnull("reason")).alias("lines"))
        .filter("lines > 0")
    )
    stored_closes = bars.select(
        *BAR_KEY, "close_price", F.col("trade_date").alias("bar_date")
    )
    mismatch_sql = "bar_date IS NOT NULL AND NOT file_close <=> close_price"
    comparison = (
        stored_closes.join(file_closes, BAR_KEY, "full")
        .groupBy("ticker")
        .agg(
            F.expr("max(if(lines > 0, trade_date, null)) AS file_last_date"),
            F.expr(f"sum(if({mismatch_sql}, lines, 0)) AS changed_closes"),
            # The set is bounded: at most one entry per calendar day.
            F.collect_set("bar_date").alias("bar_dates"),
        )
        .selectExpr(
            "ticker",
            "file_last_date",
            "array_max(bar_dates) AS stored_last_date",
            _bars_behind_sql("file_last_date"),
            "changed_closes",
        )
    )
    status = (
        F.when(F.isnull("size"), "no_file")
        .when(F.col("bars_behind") > 0, "stale")
        .when(F.col("changed_closes") > 0, "differs")
        .otherwise("current")
    )
    return conform_to_schema(
        files.join(comparison, "ticker", "left").withColumn("status", status).fillna(0),
        """ticker string, status string, file_last_date date, stored_last_date date,
        bars_behind bigint, changed_closes bigint""",
    )


def build_folder_report(
    files: DataFrame,
    headers: DataFrame,
    validated_records: DataFrame,
    price_bars: DataFrame,
) -> DataFrame:
    """Report the first failed check, if any, for each expected or existing staged file.

    In ``files``, unexpected files have a null ``ticker`` and missing files a null ``size``. Metrics
    cover only the remaining files, whose contents are in ``headers`` and ``validated_records``.
    """
    counts = validated_records.groupBy("ticker").agg(
        F.expr(f"count({_ACCEPTED_DATE}) AS accepted"),
        F.expr("count(reason) AS rejected"),
        F.expr(
            f"count({_ACCEPTED_DATE}) - count(DISTINCT {_ACCEPTED_DATE}) AS repeated_dates"
        ),
        F.expr(f"max({_ACCEPTED_DATE}) AS last_date"),
    )
    by_ticker = price_bars.select(*BAR_KEY).distinct().groupBy("ticker")
    required = F.lit([CSV_LABELS[field.name] for field in fields_of(STAGED_SCHEMA)])
    file_metrics = (
        _with_header_names(headers)
        .withColumn(
            "missing_columns", F.array_except(required, F.coalesce("names", F.array()))
        )
        .join(counts, "ticker", "left")
        .join(
            by_ticker.agg(F.collect_list("trade_date").alias("bar_dates")),
            "ticker",
            "left",
        )
        .selectExpr(
            "file_name",
            "names IS NULL AS is_empty",
            "missing_columns",
            *counts.columns[1:],
            _bars_behind_sql("last_date"),
        )
        .fillna(0)
    )
    status = (
        F.when(F.isnull("ticker"), "unexpected")
        .when(F.isnull("size"), "no_file")
        .when(F.col("is_empty"), "empty")
        .when(F.array_size("missing_columns") > 0, "missing_columns")
        .when(F.col("rejected") > 0, "bad_lines")
        .when(F.col("repeated_dates") > 0, "repeated_dates")
        .when(F.col("bars_behind") > 0, "stale")
        .otherwise("ok")
    )
    return conform_to_schema(
        files.join(file_metrics, "file_name", "left").withColumn("status", status),
        """file_name string, status string, missing_columns array<string>, accepted bigint,
        rejected bigint, repeated_dates bigint, last_date date, bars_behind bigint""",
    )


def _bars_behind_sql(date_col: str) -> str:
    """Return SQL that counts the ``bar_dates`` after ``date_col``, or all of them if it is null."""
    return f"array_size(filter(bar_dates, day -> coalesce(day > {date_col}, true))) AS bars_behind"


def _with_header_names(blocks: DataFrame) -> DataFrame:
    """Parse ``header`` into an array of column ``names``; null if the file has no header."""
    cleaned = blocks.withColumn(
        "header", F.nullif(csv_text.strip_bom_and_cr("header"), F.lit(""))
    )
    return cleaned.withColumn("names", csv_text.split_fields(F.col("header")))


def _layout(names_col: str) -> Column:
    """Build a struct of header ``width`` and known column indices (``places``: 0-based, -1 if absent)."""
    indices = [
        f"int(array_position({names_col}, '{label}')) - 1"
        for label in CSV_LABELS.values()
    ]
    return F.expr(
        f"struct(size({names_col}) AS width, array({', '.join(indices)}) AS places)"
    )
