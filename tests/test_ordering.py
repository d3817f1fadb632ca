"""Test row numbers, ranks, pooled bands and connected components against single-task results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from candlemill.operators import bands, ordering
from candlemill.operators.components import connected_components
from tests.comparing import assert_same_rows, collect_rows
from tests.markets import day


@pytest.fixture(scope="module")
def spread_out(spark):
    """Return a session without partition coalescing or auto-broadcast to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "13")
    return session


@pytest.fixture(scope="module")
def scores(spread_out):
    """Return a skewed DataFrame with most rows in one group and most scores tied."""
    rng = random.Random(3)
    groups = ["hot"] * 6 + ["a", "", None]
    values = [0] * 8 + [None, -1, 1, 2, 3]
    rows = [(key, rng.choice(groups), rng.choice(values)) for key in range(900)]
    return spread_out.createDataFrame(rows, "key int, sector string, score int")


def test_row_number_matches_window_function(scores):
    order_by = [F.desc_nulls_last("score"), "key"]
    row_number = F.row_number().over(Window.partitionBy("sector").orderBy(*order_by))

    result = ordering.with_row_number(scores, "number", "sector", order_by)

    assert_same_rows(
        collect_rows(result), collect_rows(scores.withColumn("number", row_number))
    )


def test_descending_rank_matches_window_function(scores):
    rank = F.rank().over(
        Window.partitionBy("sector").orderBy(F.desc_nulls_last("score"))
    )
    expected = scores.withColumn("rank", F.when(F.isnotnull("score"), rank))

    result = ordering.with_descending_rank(scores, "rank", "sector", "score", key="key")

    assert_same_rows(collect_rows(result), collect_rows(expected))


@pytest.mark.parametrize("block_rows", [10, 37])
def test_pooled_bands_match_global_window_with_skewed_dates(spread_out, block_rows):
    rng = random.Random(4)
    keys = [(f"C{n}", day(50)) for n in range(200)] + [
        ("C0", day(n * 40)) for n in range(60)
    ]
    rows = [
        (*key, rng.choice([None, 5.0, round(rng.uniform(1, 99), 2)])) for key in keys
    ]
    bars = spread_out.createDataFrame(
        rows, "company string, trade_date date, close_price double"
    )
    reference_df = bands.with_raw_bands(
        bars, sequence=Window.orderBy("trade_date", "company")
    )

    result = bands.with_pooled_bands(bars, block_rows=block_rows)

    assert_same_rows(
        collect_rows(result), collect_rows(bands.fill_band_nulls(reference_df))
    )


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = random.Random(5).sample(range(100, 160), 60)
    star, cycle = list(range(200, 230)), [1, 2, 3]
    edges = [*zip(chain, chain[1:], strict=False), *((229, node) for node in star)]
    edges += [(1, 2), (2, 3), (3, 1), (2, 1), (9, 9)]

    labels = connected_components(spark.createDataFrame(edges, "a int, b int"))

    expected = [(node, min(nodes)) for nodes in (chain, star, cycle) for node in nodes]
    assert_same_rows(collect_rows(labels), expected)
