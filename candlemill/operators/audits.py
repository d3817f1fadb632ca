"""Data quality checks for downloaded bars: invalid values, gaps and source restatements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.series import series_window
from candlemill.operators.bars import filter_valid_keys, round_to_cents
from candlemill.operators.groups import with_salt
from candlemill.schemas import BAR_KEY, conform_to_schema

# Maps each fault to the SQL predicate that detects it. Comparisons with null never match.
FAULTS = {
    "missing_price": """
        open_price IS NULL OR high_price IS NULL OR low_price IS NULL OR close_price IS NULL""",
    "non_positive_price": "least(open_price, high_price, low_price, close_price) <= 0",
    "high_below_low": "high_price < low_price",
    "outside_range": """
        greatest(open_price, close_price) > high_price
        OR least(open_price, close_price) < low_price""",
    "negative_adj_close": "adj_close < 0",
    "bad_volume": "volume IS NULL OR volume < 0",
}

# Maps each column tracked for restatements to its change count column.
_CHANGE_COUNT_COLUMNS = {
    "close_price": "close_changes",
    "adj_close": "adj_close_changes",
    "volume": "volume_changes",
}


def bar_faults(bars: DataFrame) -> DataFrame:
    """Return one row per bar and failed check in ``FAULTS``."""
    faults = F.array(
        *[F.expr(f"if({rule}, '{fault}', null)") for fault, rule in FAULTS.items()]
    )
    invalid_df = bars.filter(" OR ".join(f"({rule})" for rule in FAULTS.values()))
    return invalid_df.select(*BAR_KEY, F.explode(faults).alias("fault")).filter(
        "fault IS NOT NULL"
    )


def trading_gaps(price_bars: DataFrame) -> DataFrame:
    """Find gaps between a ticker's consecutive bars during which other tickers traded."""
    bar_keys = filter_valid_keys(price_bars).select(*BAR_KEY)

    # There is only one row per date, so both the global window and the broadcast stay small.
    market_days = bar_keys.select("trade_date").distinct()
    calendar = market_days.withColumn(
        "day", F.row_number().over(Window.orderBy("trade_date"))
    )

    window = series_window(bar_keys)
    missed_days = F.col("day") - F.lag("day").over(window) - 1
    return (
        bar_keys.distinct()
        .join(F.broadcast(calendar), "trade_date")
        .select(
            "ticker",
            F.lag("trade_date").over(window).alias("last_date_before"),
            F.col("trade_date").alias("first_date_after"),
            missed_days.cast("bigint").alias("missed_days"),
        )
        .filter("missed_days > 0")
    )


def adjustment_events(bars: DataFrame, min_change: float = 0.005) -> DataFrame:
    """The bars on which the ratio of adjusted close to close steps by more than ``min_step``.

    Prices should be unrounded, or cents alone would make a cheap share's ratio jump.
    """
    window = series_window(bars)
    factor = F.expr("adj_close / close_price")
    factor_ratio = F.try_divide("factor", "previous_factor")
    return (
        bars.filter("close_price > 0 AND adj_close > 0")
        .select(
            *BAR_KEY,
            F.lag("trade_date").over(window).alias("previous_date"),
            factor.alias("factor"),
            F.lag(factor).over(window).alias("previous_factor"),
        )
        .filter(
            ~factor_ratio.between(1 - min_change, 1 + min_change)
            & ~F.isnan(factor_ratio)
        )
    )


def restatements(price_bars: DataFrame) -> DataFrame:
    """The bars whose close, adjusted close or volume changed between downloads, and how often.

    An aggregation first finds the few bars with more than one value. Their versions have no
    bound, so changes are counted within each hour of fetching, and then across the hours.
    """
    downloads = round_to_cents(filter_valid_keys(price_bars)).select(
        *BAR_KEY, "fetched_at", *_CHANGE_COUNT_COLUMNS
    )
    single_version_runs = _versions_of_restated_bars(downloads).select(
        *BAR_KEY,
        "fetched_at",
        F.expr("timestampdiff(HOUR, TIMESTAMP_NTZ '1970-01-01', fetched_at) AS hour"),
        F.struct(*_CHANGE_COUNT_COLUMNS).alias("first"),
        F.struct(*_CHANGE_COUNT_COLUMNS).alias("last"),
        F.lit(1).alias("version_count"),
        *[F.lit(0).alias(count_col) for count_col in _CHANGE_COUNT_COLUMNS.values()],
    )
    merged_runs = _merge_runs(
        _merge_runs(single_version_runs, [*BAR_KEY, "hour"]), BAR_KEY
    )
    closes = {
        "first_close": F.col("first.close_price"),
        "latest_close": F.col("last.close_price"),
    }
    return conform_to_schema(
        merged_runs.withColumns(closes),
        """ticker string, trade_date date, version_count bigint, close_changes bigint,
        adj_close_changes bigint, volume_changes bigint, first_close decimal(38,2),
        latest_close decimal(38,2)""",
    )


def _versions_of_restated_bars(downloads: DataFrame) -> DataFrame:
    """Return one row per version of each bar that has had more than one value.

    The join is salted by fetch time. A 64-bit mask tracks which salts occur among a bar's versions.
    """
    salted = with_salt(downloads, "fetched_at", salts=64)
    has_changes = " OR ".join(
        f"min({name}) < max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in _CHANGE_COUNT_COLUMNS
    )
    restated_keys = (
        salted.groupBy(*BAR_KEY)
        .agg(
            F.expr(has_changes).alias("varies"),
            F.expr("bit_or(shiftleft(1L, salt)) AS mask"),
        )
        .filter("varies")
        .selectExpr(
            *BAR_KEY,
            "explode(filter(sequence(0, 63), bit -> getbit(mask, bit) = 1)) salt",
        )
    )
    return salted.join(restated_keys, [*BAR_KEY, "salt"], "left_semi").distinct()


def _merge_runs(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each group's runs of versions into one, including changes at run boundaries."""
    fetch_window = Window.partitionBy(*keys).orderBy("fetched_at")

    def count_changes(name: str, count_col: str) -> Column:
        boundary_changes = (
            f"count_if(before IS NOT NULL AND NOT before.{name} <=> first.{name})"
        )
        return F.expr(f"sum({count_col}) + {boundary_changes}").alias(count_col)

    return (
        runs.withColumn("before", F.lag("last").over(fetch_window))
        .groupBy(*keys)
        .agg(
            F.min("fetched_at").alias("fetched_at"),
            F.min_by("first", "fetched_at").alias("first"),
            F.max_by("last", "fetched_at").alias("last"),
            F.sum("version_count").alias("version_count"),
            *[
                count_changes(name, count_col)
                for name, count_col in _CHANGE_COUNT_COLUMNS.items()
            ],
        )
    )
