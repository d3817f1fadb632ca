"""Bollinger bands: the moving average close, plus or minus a multiple of the standard deviation."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlemill.defaults import BAND_ROWS, BAND_WIDTH
from candlemill.functions.rounding import fast_round, to_scaled_units
from candlemill.functions.series import series_window, series_key
from candlemill.operators.ordering import with_position
from candlemill.schemas import conform_to_schema

BANDS_SCHEMA = (
    "band_sma decimal(38,6), band_stddev double, upper_band double, lower_band double"
)

# A close must cross a band by more than this, so floating-point error never causes a breakout.
TOLERANCE = 1e-6


def with_bands(
    bars: DataFrame, rows: int = BAND_ROWS, width: float = BAND_WIDTH
) -> DataFrame:
    """Add the four band columns per series, with zeros where there are too few closes."""
    return fill_band_nulls(with_raw_bands(bars, rows, width))


def with_raw_bands(
    bars: DataFrame,
    rows: int = BAND_ROWS,
    width: float = BAND_WIDTH,
    sequence: WindowSpec | None = None,
) -> DataFrame:
    """Add ``band_sma``, ``band_stddev``, ``upper_band`` and ``lower_band`` from closes in cents.

    The frame is the last ``rows`` rows of the ``sequence`` window, by default the bar's series.
    With fewer than two closes in the frame, the sample standard deviation and both bands are null.
    """
    if rows < 1:
        raise ValueError("A frame must hold at least one row")
    frame = (sequence or series_window(bars)).rowsBetween(1 - rows, Window.currentRow)
    statistics = {
        "band_sma": F.try_divide(
            F.sum("_cents").over(frame), F.count("_cents").over(frame) * 100
        ),
        "band_stddev": F.stddev_samp("_cents").over(frame) / 100,
    }
    sma = F.col("band_sma")
    band_offset = F.col("band_stddev") * width
    return (
        bars.withColumn("_cents", to_scaled_units("close_price", 2))
        .withColumns(statistics)
        .withColumn("band_sma", fast_round("band_sma", 6))
        .withColumns({"upper_band": sma + band_offset, "lower_band": sma - band_offset})
        .drop("_cents")
    )


def fill_band_nulls(bars: DataFrame) -> DataFrame:
    """Fill null standard deviations and bands with zero, leaving the moving average unchanged."""
    return bars.fillna(0.0, ["band_stddev", "upper_band", "lower_band"])


def with_pooled_bands(
    bars: DataFrame,
    rows: int = BAND_ROWS,
    width: float = BAND_WIDTH,
    block_rows: int = 4000,
) -> DataFrame:
    """Add bands over one global window of all companies' bars, ordered by date and company.

    The rows are split into equal-sized blocks that are processed in parallel. Each block overlaps
    the end of the previous one so that its first window frames are complete.
    """
    if block_rows < rows:
        raise ValueError("A block must be at least as long as the frame")
    primary_block = F.expr(f"position div {block_rows}")
    last_overlap_block = F.expr(f"(position + {rows - 1}) div {block_rows}")
    indexed = with_position(bars, ["trade_date", "company"])
    blocks = indexed.withColumn(
        "_block", F.explode(F.sequence(primary_block, last_overlap_block))
    )
    banded = with_raw_bands(
        blocks, rows, width, Window.partitionBy("_block").orderBy("position")
    )
    return fill_band_nulls(
        banded.filter(F.col("_block") == primary_block).drop("_block", "position")
    )


def closes_above(band_expr: str) -> Column:
    """Return whether the close is above the band given by the SQL expression ``band_expr``."""
    return F.expr(f"close_price > {band_expr} + {TOLERANCE}")


def closes_below(band_expr: str) -> Column:
    """Return whether the close is below the band given by the SQL expression ``band_expr``."""
    return F.expr(f"close_price < {band_expr} - {TOLERANCE}")


def breakout_side() -> Column:
    """Return ``above`` or ``below`` if a bar closes outside its bands, otherwise null.

    A breakout requires a positive standard deviation, so zero-filled bands are ignored.
    """
    side = F.when(closes_above("upper_band"), "above").when(
        closes_below("lower_band"), "below"
    )
    return F.when(F.col("band_stddev") > 0, side)


def band_series(banded: DataFrame) -> DataFrame:
    """Return closes and bands for charting, sorted by date within each company.

    Each company's rows must be in a single partition, as they are after ``with_bands``.
    """
    return conform_to_schema(
        banded.sortWithinPartitions(series_key(banded), "trade_date"),
        """company string, trade_date date, close_price decimal(38,2), band_sma decimal(38,6),
        upper_band double, lower_band double""",
    )


def breakout_spells(banded: DataFrame) -> DataFrame:
    """Return one row per run of a company's consecutive bars that close beyond the same band."""
    window = series_window(banded)
    key = series_key(banded)
    breakouts = (
        banded.withColumns(
            {"side": breakout_side(), "bar": F.row_number().over(window)}
        )
        .filter("side IS NOT NULL")
        .withColumn(
            "bars_elsewhere",
            F.col("bar")
            - F.row_number().over(Window.partitionBy(key, "side").orderBy("bar")),
        )
    )
    # Gaps and islands: the number of earlier bars not on this side is constant within a run.
    runs = breakouts.groupBy(
        F.col(key).alias("series"), "company", "side", "bars_elsewhere"
    ).agg(
        F.min("trade_date").alias("start_date"),
        F.max("trade_date").alias("end_date"),
        F.count("*").alias("bar_count"),
        F.min_by("close_price", "trade_date").alias("start_close"),
        F.max_by("close_price", "trade_date").alias("end_close"),
    )
    return conform_to_schema(
        runs,
        """company string, start_date date, end_date date, side string, bar_count bigint,
        start_close decimal(38,2), end_close decimal(38,2)""",
    )
