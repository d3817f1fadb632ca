"""Long rolling indicators: the 52-week range and the moving averages.

Window frames are measured in rows, not days. Each ends at the current row and is shorter at the
start of a series. Null closes count towards the frame size but are ignored by the aggregates.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlemill.defaults import LONG_AVERAGE_ROWS, ROWS_PER_YEAR, SHORT_AVERAGE_ROWS
from candlemill.functions.rounding import fast_round
from candlemill.functions.series import (
    before,
    series_window,
    series_key,
    cumulative_window,
)

AVERAGE_ROWS = (SHORT_AVERAGE_ROWS, LONG_AVERAGE_ROWS)

_TILE_ROWS = (1, 5, 25)

# The NumPy ufunc that merges two tiles, and its identity value. As in Spark, NaN sorts highest.
_REDUCERS = {
    "max": (np.maximum, -np.inf),
    "min": (np.fmin, np.nan),
    "sum": (np.add, 0.0),
}

# Maximum natural log of an exponential weight before the weights are reset.
_MAX_LOG_WEIGHT = 300


class TrailingAggregate(NamedTuple):
    """An aggregate of one column over the last ``rows`` rows. An all-null frame sums to zero."""

    function: Literal["max", "min", "sum", "count"]
    column: str
    rows: int

    @property
    def name(self) -> str:
        """The name of the temporary column that holds this aggregate."""
        return f"_{self.function}_{self.column}_{self.rows}"


def with_long_indicators(
    bars: DataFrame,
    range_rows: int = ROWS_PER_YEAR,
    average_rows: Sequence[int] = AVERAGE_ROWS,
    in_batches: bool = False,
) -> DataFrame:
    """Add ``high_52w`` and ``low_52w`` (rolling max and min close) and one ``sma_<n>`` per length.

    Closes are scaled to whole millionths before averaging, so the result does not depend on
    summation order. For ``in_batches``, see ``with_trailing_aggregates``.
    """
    frames = _indicator_frames(range_rows, average_rows)
    aggregated = with_trailing_aggregates(_with_scaled_close(bars), frames, in_batches)
    return _with_averages(aggregated, average_rows).drop("_millionths")


def get_latest_long_indicators(bars: DataFrame) -> DataFrame:
    """Return each ticker's latest non-null close, its date and that bar's long indicators."""
    recency_window = Window.partitionBy("ticker").orderBy(F.desc("trade_date"))
    ranked = (
        _with_scaled_close(bars)
        .withColumn(
            "closes_since",
            F.count("close_price").over(cumulative_window(recency_window)),
        )
        .filter("closes_since > 0")
        .withColumn("age", F.row_number().over(recency_window))
    )
    indicator_aggs = [
        F.expr(f"{function}(if(age <= {rows}, {column}, null)) AS {name}")
        for name, (function, column, rows) in _indicator_frames(
            ROWS_PER_YEAR, AVERAGE_ROWS
        ).items()
    ]
    latest = ranked.groupBy("ticker").agg(
        F.max("trade_date").alias("trade_date"),
        F.max_by("close_price", "trade_date").alias("close_price"),
        *indicator_aggs,
    )
    return _with_averages(latest, AVERAGE_ROWS)


def with_trailing_aggregates(
    bars: DataFrame, frames: Mapping[str, TrailingAggregate], in_batches: bool = False
) -> DataFrame:
    """Add long trailing aggregates per series, one column per entry of ``frames``.

    Spark recomputes a sliding frame for every row. This function instead builds each frame from
    partial aggregates (tiles): a small tile covers five rows, and a large tile five small tiles.
    A 252-row frame takes 22 steps, with one shuffle and one sort. Unlike subtracting cumulative
    sums, this keeps a bad value from affecting frames that do not contain it.

    With ``in_batches``, the same tiles are computed as doubles over Arrow batches, which is faster
    than window functions. Each series must already be in a single partition, and is returned
    contiguously in date order. Use it when full rows are written out: Spark can no longer prune
    columns, and a downstream join or window would trigger another shuffle.
    """
    if min(frame.rows for frame in frames.values()) < 1:
        raise ValueError("A frame must hold at least one row")
    if in_batches:
        return _with_trailing_aggregates_batched(bars, frames)
    window_sql = f"PARTITION BY {series_key(bars)} ORDER BY trade_date"
    tiled = bars
    for level, size in enumerate(_TILE_ROWS):
        tiles = sorted({frame._replace(rows=size) for frame in frames.values()})
        smaller_sizes = _TILE_ROWS[:level]
        tiled = tiled.withColumns(
            {t.name: _aggregate_tiles(t, smaller_sizes, window_sql) for t in tiles}
        )
    results = [
        _aggregate_tiles(f, _TILE_ROWS, window_sql).alias(name)
        for name, f in frames.items()
    ]
    return tiled.select(*bars.drop(*frames).columns, *results)


def with_exponential_average(bars: DataFrame, span: int) -> DataFrame:
    """Add ``ema_<span>``, the exponential moving average of the close. Closes must be non-null.

    The EMA is seeded with the first close and uses the smoothing factor ``2 / (span + 1)``. The
    recurrence is unrolled into a running sum with exponentially growing weights. To avoid
    overflow, rows are split into blocks and each block carries over the previous block's sum.
    Older blocks are dropped, as their weight is under 1e-130, far below double precision.
    """
    if span < 2:
        raise ValueError("An exponential average needs a span of at least two rows")
    alpha = 2 / (span + 1)
    decay_rate = -math.log(1 - alpha)
    block_rows = int(_MAX_LOG_WEIGHT / decay_rate)

    window = series_window(bars)
    block_window = Window.partitionBy(
        series_key(bars), F.expr(f"_index div {block_rows}")
    )
    index = F.col("_index")
    offset = F.col("_index") % block_rows
    weighted = F.when(index == 0, 1.0).otherwise(alpha) * F.col("close_price")
    running_sum = F.sum(weighted * F.exp(offset * decay_rate)).over(
        cumulative_window(block_window.orderBy("trade_date"))
    )
    block_sum = F.when(offset == block_rows - 1, F.col("_in_block"))
    carryover = F.last(block_sum, True).over(before(window))
    decayed_carryover = F.coalesce(carryover, F.lit(0.0)) * F.exp(
        (offset + 1) * -decay_rate
    )
    # Clamp to the running min and max so that a constant close gives an exactly constant EMA.
    ema = F.least(
        F.greatest(F.col("_in_block") + decayed_carryover, "_lowest"), "_highest"
    )
    running_stats = {
        "_index": F.row_number().over(window) - 1,
        "_lowest": F.min("close_price").over(cumulative_window(window)),
        "_highest": F.max("close_price").over(cumulative_window(window)),
    }
    return (
        bars.withColumns(running_stats)
        .withColumn("_in_block", running_sum * F.exp(offset * -decay_rate))
        .select(*bars.columns, ema.alias(f"ema_{span}"))
    )


def _indicator_frames(
    range_rows: int, average_rows: Sequence[int]
) -> dict[str, TrailingAggregate]:
    frames = {
        "high_52w": TrailingAggregate("max", "close_price", range_rows),
        "low_52w": TrailingAggregate("min", "close_price", range_rows),
    }
    for rows in average_rows:
        frames[f"sma_{rows}"] = TrailingAggregate("sum", "_millionths", rows)
        frames[f"_closes_{rows}"] = TrailingAggregate("count", "_millionths", rows)
    return frames


def _with_scaled_close(bars: DataFrame) -> DataFrame:
    return bars.withColumn(
        "_millionths", F.rint(fast_round("double(close_price)", 6) * 1e6)
    )


def _with_averages(aggregated: DataFrame, average_rows: Sequence[int]) -> DataFrame:
    """Convert the sums from ``_indicator_frames`` to moving averages."""
    means = {
        f"sma_{n}": F.expr(f"try_divide(sma_{n}, _closes_{n} * 1e6)")
        for n in average_rows
    }
    return aggregated.withColumns(means).drop(*[f"_closes_{n}" for n in average_rows])


def _split_frame_into_tiles(
    rows: int, tile_sizes: Sequence[int]
) -> list[tuple[int, int]]:
    """Return the size and lag offset of each tile in a frame, largest tile first."""
    tiles, offset = [], 0
    for size in reversed(tile_sizes):
        while offset + size <= rows:
            tiles.append((size, offset))
            offset += size
    return tiles


def _aggregate_tiles(
    frame: TrailingAggregate, tile_sizes: Sequence[int], window_sql: str
) -> Column:
    """Aggregate a frame from its tiles, largest first. With no tiles, use only the current row."""
    function, column, rows = frame
    if not tile_sizes:
        single_row_sql = {
            "sum": f"coalesce({column}, 0)",
            "count": f"int({column} IS NOT NULL)",
        }
        return F.expr(single_row_sql.get(function, column))
    min_max_fn = {"max": "greatest", "min": "least"}.get(function)
    default = "null" if min_max_fn else "0"
    terms = []
    for size, offset in _split_frame_into_tiles(rows, tile_sizes):
        tile = frame._replace(rows=size).name
        terms.append(
            f"lag({tile}, {offset}, {default}) OVER ({window_sql})" if offset else tile
        )
    return F.expr(
        f"{min_max_fn}({', '.join(terms)}, null)" if min_max_fn else " + ".join(terms)
    )


def _with_trailing_aggregates_batched(
    bars: DataFrame, frames: Mapping[str, TrailingAggregate]
) -> DataFrame:
    """Add trailing aggregates over Arrow batches.

    Each task holds one batch in memory at a time, plus enough lookback rows for the longest frame.
    """
    key = series_key(bars)
    passthrough_cols = bars.drop(*frames).columns
    input_cols = sorted({key, *(frame.column for frame in frames.values())})
    max_frame_rows = max(frame.rows for frame in frames.values())
    # Use only plain values and closures so that executors do not need this package installed.
    agg_specs = {
        name: (*frame, _split_frame_into_tiles(frame.rows, _TILE_ROWS))
        for name, frame in frames.items()
    }
    subtiles_by_size = {
        size: _split_frame_into_tiles(size, _TILE_ROWS[:n])
        for n, size in enumerate(_TILE_ROWS)
        if n
    }

    def aggregate(
        values: pa.Array,
        row_index: np.ndarray,
        function: str,
        rows: int,
        frame_tiles: list[tuple[int, int]],
    ) -> pa.Array:
        """Compute a trailing aggregate. ``row_index`` is each row's 0-based index in its series."""
        running_count = np.append(
            0, values.is_valid().to_numpy(zero_copy_only=False)
        ).cumsum()
        counts = (
            running_count[1:]
            - running_count[np.arange(len(values)) - np.minimum(row_index, rows - 1)]
        )
        if function == "count":
            return pa.array(counts.astype(np.int32))
        combine, identity = _REDUCERS[function]
        tiles = {1: values.cast(pa.float64()).fill_null(identity).to_numpy()}

        def lag(tile: tuple[int, int]) -> np.ndarray:
            size, offset = tile
            lagged = np.roll(tiles[size], offset)
            lagged[row_index < offset] = identity
            return lagged

        with np.errstate(over="ignore", invalid="ignore"):
            for size, subtiles in subtiles_by_size.items():
                tiles[size] = reduce(combine, map(lag, subtiles))
            result = reduce(combine, map(lag, frame_tiles))
        return pa.array(result, mask=None if function == "sum" else counts == 0)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookback = []
        for batch in batches:
            buffer = pa.concat_batches([*lookback, batch.select(input_cols)])
            bounds = np.append(0, pc.run_end_encode(buffer[key]).run_ends)
            row_index = np.arange(len(buffer)) - np.repeat(bounds[:-1], np.diff(bounds))
            results = [
                aggregate(buffer[column], row_index, function, rows, frame_tiles)[
                    len(buffer) - len(batch) :
                ]
                for function, column, rows, frame_tiles in agg_specs.values()
            ]
            yield pa.record_batch(
                [*batch.select(passthrough_cols).columns, *results],
                names=[*passthrough_cols, *agg_specs],
            )
            lookback = [buffer[-max_frame_rows:]]

    schema = StructType([bars.schema[name] for name in passthrough_cols])
    for name, frame in frames.items():
        schema.add(name, "integer" if frame.function == "count" else "double")
    return bars.sortWithinPartitions(key, "trade_date").mapInArrow(
        process_batches, schema
    )
