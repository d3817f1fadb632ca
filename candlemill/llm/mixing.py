"""Interleave sources in target proportions using Pfair scheduling.

Each source is shuffled and split into blocks, and each slot of the mix holds one block. Block ``i``
(zero-based) of a source with weight ``w`` is released at slot ``floor(i / w)`` and due before slot
``ceil((i + 1) / w)``. Scheduling the released block with the earliest deadline meets every deadline,
so after any number of slots each source is less than one block from its target. See Baruah et al.,
"Proportionate Progress: A Notion of Fairness in Resource Allocation" (1996).

When the weights are integer shares of a period, the schedule repeats after that period. A single
period is computed and broadcast, so every block can look up its slot independently.
"""

import heapq
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.columns import pack_row, unpack_row
from candlemill.operators.groups import MAX_BROADCAST_ROWS
from candlemill.sources.stored import materialize

# Weights are rounded to shares of this many slots, unless the smallest needs more to get a slot.
STANDARD_PERIOD = 10_000

# The period is capped because the schedule is broadcast with one row per slot.
MAX_PERIOD = MAX_BROADCAST_ROWS

Weights = Mapping[str | None, float]


@dataclass(frozen=True)
class BlockConfig:
    """The number of documents per block and the seed used to shuffle them."""

    rows: int = 4
    seed: int = 0


def tempered_weights(
    docs: DataFrame, exponent: float = 0.5, max_boost: float = 2.0
) -> Weights:
    """Weight each ``source`` by its row count raised to ``exponent``, downweighting the largest.

    Weights are capped at ``max_boost`` times the source's share of rows, since a tiny source would
    otherwise be exhausted immediately and end the mix. Null sources and those too small for their
    own weight are pooled under None. If the pool is also too small, the next smallest source is
    added to it.
    """
    counts_df = materialize(
        docs.groupBy(F.col("source").cast("string").alias("source")).count()
    )
    total = counts_df.agg(F.sum("count")).first()[0] or 0
    counts = dict(
        counts_df.dropna().filter(F.col("count") >= total / STANDARD_PERIOD).collect()
    )
    if 0 < total - sum(counts.values()) < total / STANDARD_PERIOD:
        del counts[min(sorted(counts), key=counts.get)]
    if pooled_count := total - sum(counts.values()):
        counts[None] = pooled_count

    weights = {}
    remaining_weight = 1.0
    remaining_raw_weight = sum(count**exponent for count in sorted(counts.values()))
    for source in sorted(
        counts, key=lambda source: (counts[source], _source_sort_key(source))
    ):
        raw_weight = counts[source] ** exponent
        weights[source] = min(
            remaining_weight * raw_weight / remaining_raw_weight,
            max_boost * counts[source] / total,
        )
        remaining_weight = remaining_weight - weights[source]
        remaining_raw_weight = remaining_raw_weight - raw_weight
    return weights


def with_mix_schedule(
    docs: DataFrame, weights: Weights, config: BlockConfig = BlockConfig()
) -> DataFrame:
    """Add the mix schedule columns to ``docs(doc_id, source)``.

    Null and unlisted sources share the weight under None. Sources without rows are excluded, and
    the remaining weights are normalized to sum to 1 and rounded to integer shares of a period.
    The new columns are that ``weight``, the row's ``block`` within its source, the block's
    ``release``, ``deadline`` and ``slot``, and ``in_mix``.

    The mix ends at the first slot whose source is exhausted, so no document is used twice; later
    rows keep their slots but are not ``in_mix``. A source's last block may be partial. Rows without
    a weight have a null schedule. Rows with duplicate or null ids are scheduled consecutively in
    arbitrary order. Positive weights never round to zero: a weight below one millionth of the total
    raises ``ValueError``.
    """
    output_columns = ("weight", "block", "release", "deadline", "slot", "in_mix")
    return unpack_row(_build_schedule(docs, weights, config), *output_columns)


def mixed(
    docs: DataFrame, weights: Weights, config: BlockConfig = BlockConfig()
) -> DataFrame:
    """Return the rows that ``with_mix_schedule`` marks ``in_mix``, unchanged and in mix order."""
    return unpack_row(
        _build_schedule(docs, weights, config)
        .filter("in_mix")
        .orderBy("slot", "position")
    )


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Convert positive weights to proportional integer shares, exact if they fit in one period."""
    total = sum(map(Fraction, weights))
    exact_ratios = [Fraction(weight) / total for weight in weights]
    num_slots = max(STANDARD_PERIOD, math.ceil(1 / min(exact_ratios, default=1)))
    if num_slots > MAX_PERIOD:
        raise ValueError(
            f"A weight is under 1/{MAX_PERIOD} of all; pool its source under None"
        )

    approx_ratios = [ratio.limit_denominator(num_slots) for ratio in exact_ratios]
    period = math.lcm(*[ratio.denominator for ratio in approx_ratios])
    if period <= num_slots and sum(approx_ratios) == 1:
        return [int(ratio * period) for ratio in approx_ratios]
    shares = [int(ratio * num_slots) for ratio in exact_ratios]
    by_remainder = sorted(
        range(len(exact_ratios)), key=lambda i: shares[i] - exact_ratios[i] * num_slots
    )
    for source in by_remainder[: num_slots - sum(shares)]:
        shares[source] += 1
    return shares


def earliest_deadline_first(shares: Sequence[int]) -> list[list[int]]:
    """Return the slots assigned to each source in one period. Ties go to the earlier source."""
    period = sum(shares)
    releases: list[list[tuple[int, int]]] = [[] for _ in range(period)]
    for source, share in enumerate(shares):
        for block in range(share):
            deadline = math.ceil(Fraction((block + 1) * period, share))
            releases[block * period // share].append((deadline, source))

    slots: list[list[int]] = [[] for _ in shares]
    ready: list[tuple[int, int]] = []
    for slot, released in enumerate(releases):
        for block in released:
            heapq.heappush(ready, block)
        slots[heapq.heappop(ready)[1]].append(slot)
    return slots


def _build_schedule(
    docs: DataFrame, weights: Weights, config: BlockConfig
) -> DataFrame:
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")
    sources = sorted(weights, key=_source_sort_key)
    numbered_df, counts = _with_position(_assign_streams(docs, sources, config.seed))

    active_streams = [
        s for s, source in enumerate(sources) if weights[source] > 0 and s in counts
    ]
    shares = to_integer_shares([weights[sources[stream]] for stream in active_streams])
    slots_by_stream = dict(
        zip(active_streams, earliest_deadline_first(shares), strict=True)
    )
    period = max(sum(shares), 1)

    def first_empty_slot(stream: int) -> int:
        cycle, slot_idx = divmod(
            -(-counts[stream] // config.rows), len(slots_by_stream[stream])
        )
        return cycle * period + slots_by_stream[stream][slot_idx]

    end_slot = min(map(first_empty_slot, slots_by_stream), default=0)
    scheduled_df = _with_schedule_slot(numbered_df, slots_by_stream, config)
    return scheduled_df.selectExpr(
        "row",
        "position",
        f"coalesce(share, 0) / {period} AS weight",
        "block",
        f"block * {period} div share AS release",
        f"((block + 1) * {period} + share - 1) div share AS deadline",
        f"block div share * {period} + slot_in_period AS slot",
    ).withColumn("in_mix", F.coalesce(F.col("slot") < end_slot, F.lit(False)))


def _with_schedule_slot(
    df: DataFrame, slots_by_stream: Mapping[int, list[int]], config: BlockConfig
) -> DataFrame:
    """Add the ``share`` of each row's stream, the row's ``block``, and its ``slot_in_period``."""
    schema = pa.schema({"stream": pa.int32(), "turns": pa.list_(pa.int32())})
    table = pa.table(
        {"stream": list(slots_by_stream), "turns": list(slots_by_stream.values())},
        schema=schema,
    )
    streams_df = df.sparkSession.createDataFrame(table)
    shares_df = streams_df.selectExpr("stream", "size(turns) AS share")
    slots_df = streams_df.selectExpr(
        "stream", "posexplode(turns) AS (turn, slot_in_period)"
    )
    return (
        df.join(F.broadcast(shares_df), "stream", "left")
        .withColumn("block", F.expr(f"if(share > 0, position div {config.rows}, null)"))
        .withColumn("turn", F.expr("int(block % share)"))
        .join(F.broadcast(slots_df), ["stream", "turn"], "left")
    )


def _assign_streams(
    docs: DataFrame, sources: Sequence[str | None], seed: int
) -> DataFrame:
    """Pack each row and add a random sort key (``lot``) and its weight's index (``stream``)."""
    named_sources = [source for source in sources if source is not None]
    schema = pa.schema({"source": pa.string(), "stream": pa.int32()})
    table = pa.table(
        {"source": named_sources, "stream": list(range(len(named_sources)))},
        schema=schema,
    )
    stream_ids_df = F.broadcast(docs.sparkSession.createDataFrame(table))
    sort_key = F.xxhash64(F.lit(seed), "doc_id")
    packed_df = pack_row(docs, source=F.col("source").cast("string"), lot=sort_key)
    return (
        packed_df.join(stream_ids_df, "source", "left")
        .fillna(len(named_sources), "stream")
        .drop("source")
    )


def _with_position(df: DataFrame) -> tuple[DataFrame, dict[int, int]]:
    """Number each stream's rows from 0 in ``lot`` order, and return the row count per stream too.

    The leading bits of ``lot`` split every stream into slices, several per shuffle partition. A
    row's position is the row count of all preceding slices plus its offset within its own slice.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = df.withColumn("slice", F.shiftright("lot", 62 - num_partitions.bit_length()))
    sizes_df = materialize(df.groupBy("stream", "slice").count())
    slice_offset = F.sum("count").over(
        Window.partitionBy("stream").orderBy("slice")
    ) - F.col("count")
    df = df.join(
        sizes_df.select("stream", "slice", slice_offset.alias("earlier")),
        ["stream", "slice"],
    )
    row_number = F.row_number().over(
        Window.partitionBy("stream", "slice").orderBy("lot")
    )
    counts = dict(sizes_df.groupBy("stream").sum("count").collect())
    return df.withColumn("position", F.col("earlier") + row_number - 1), counts


def _source_sort_key(source: str | None) -> tuple[bool, str]:
    """Return a key that sorts sources by name, with the pooled sources (None) last."""
    return source is None, source or ""
