"""Skewed keys are distributed across partitions, even with adaptive query execution disabled."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.datasets import Datasets
from candlemill.operators import groups, holdings, ordering
from candlemill.operators.bars import latest_downloads

PARTITIONS = 10
ROWS = 20_000


@pytest.fixture(scope="module")
def data(spark, awkward_dir) -> Datasets:
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", str(PARTITIONS))
    return Datasets(session, awkward_dir)


@pytest.fixture(scope="module")
def one_ticker(data) -> DataFrame:
    return data.spark.range(ROWS, numPartitions=1).withColumn("ticker", F.lit("007.BO"))


def assert_no_skew(df: DataFrame, expected_count: int) -> None:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == expected_count
    assert max(sizes) < 2 * expected_count / PARTITIONS


def test_bar_deduplication_handles_skewed_ticker(data):
    history_df = data.price_bars.filter("ticker = '007.BO'")
    duplicated_df = history_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(50)))
    )

    assert_no_skew(
        latest_downloads(duplicated_df),
        history_df.select("trade_date").distinct().count(),
    )


def test_valuation_handles_skewed_ticker_and_purchase_date(data, one_ticker):
    holdings_df = one_ticker.selectExpr(
        "id AS holding_id",
        "1L AS portfolio_id",
        "ticker",
        "DATE '2024-03-01' AS bought_on",
        "cast(100 AS decimal(18,2)) AS principal",
    )

    assert_no_skew(holdings.compute_valuations(holdings_df, data.bars).dropna(), ROWS)


def test_salted_join_handles_skewed_key(data, one_ticker):
    joined_df = groups.salted_left_join(
        one_ticker, data.companies, "ticker", spread_by="id"
    )

    assert_no_skew(joined_df.dropna(subset="industry"), ROWS)


def test_rank_handles_skewed_group_of_ties(one_ticker):
    tied_df = one_ticker.withColumn("score", F.lit(5))

    ranked_df = ordering.with_descending_rank(
        tied_df, "rank", "ticker", "score", key="id"
    )

    assert_no_skew(ranked_df.filter("rank = 1"), ROWS)
