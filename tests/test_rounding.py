"""Test that floating-point fast paths match exact decimal arithmetic."""

import math
import random
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlemill.functions.returns import compounded, mean_percent, percent_change
from candlemill.functions.rounding import (
    decimal_cast_sql,
    divide_half_up,
    finite,
    fast_round,
    to_cents,
)
from tests.comparing import collect_rows

HIGH_PRECISION_CONTEXT = Context(prec=400, rounding=ROUND_HALF_UP)


def round_half_up(value: Fraction | Decimal, places: int) -> Decimal:
    decimal_value = HIGH_PRECISION_CONTEXT.divide(
        *map(Decimal, value.as_integer_ratio())
    )
    return decimal_value.quantize(
        Decimal(1).scaleb(-places), context=HIGH_PRECISION_CONTEXT
    )


def make_edge_case_doubles(places: int) -> list[float]:
    """Return rounding ties, adjacent doubles and float32 prices of varied sign and magnitude."""
    rng = random.Random(places)
    ties = [
        float(Decimal(rng.randrange(10**digits) * 10 + 5).scaleb(-places - 1))
        for digits in range(14)
        for _ in range(100)
    ]
    neighbours = [
        math.nextafter(tie, direction) for tie in ties for direction in (0, math.inf)
    ]
    prices = [
        float(np.float32(round(rng.lognormvariate(4, 3), 2))) for _ in range(2000)
    ]
    return [
        sign * value for value in [0.0, *ties, *neighbours, *prices] for sign in (1, -1)
    ]


@pytest.mark.parametrize("places", [0, 2, 4, 6])
def test_doubles_round_half_up_by_decimal_representation(spark, places):
    df = spark.createDataFrame(
        [(value,) for value in make_edge_case_doubles(places)], "x double"
    )
    results = df.select(
        "x", fast_round("x", places), F.expr(decimal_cast_sql("x", places))
    )

    assert results.dtypes[2][1] == f"decimal(38,{places})"
    for value, as_double, as_decimal in collect_rows(results):
        expected = round_half_up(Decimal(repr(value)), places)
        assert (as_double, as_decimal) == (float(expected), expected), value


def test_non_finite_and_overflowing_values_become_null(spark):
    values = [math.nan, math.inf, -math.inf, None, 1e36, 1.7e308, 1e35]
    df = spark.createDataFrame([(value,) for value in values], "x double")
    results = df.select(finite("x"), to_cents("x"), F.expr(decimal_cast_sql("x", 2)))

    assert collect_rows(results) == [
        *[(None, None, None)] * 4,
        (1e36, None, None),
        (1.7e308, None, None),
        (1e35, 1e35, Decimal("1e35")),
    ]


def test_percent_change_rounds_ratio_to_six_decimal_places(spark):
    rng = random.Random(1)
    bases = [3, -3, 128, 640, 2_000_000, *(rng.randrange(1, 10**8) for _ in range(200))]
    cents = [
        (base, base + rng.randrange(-2000, 2000)) for base in bases for _ in range(30)
    ]
    prices = spark.createDataFrame(
        [(a / 100, b / 100) for a, b in cents], "a double, b double"
    )

    percentages = collect_rows(prices.select(percent_change("a", "b", base="a")))

    assert percentages == [
        (float(round_half_up(Fraction(b - a, a), 6) * 100),) for a, b in cents
    ]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(*[st.integers(-(10**15), 10**15)] * 2), max_size=50))
def test_divide_half_up_avoids_double_rounding(spark, pairs):
    pairs = [(499_996, 10_000_000), (-1, 20), (5, 0), *pairs]
    amounts = [(Decimal(a).scaleb(-2), Decimal(b).scaleb(-2)) for a, b in pairs]
    df = spark.createDataFrame(amounts, "a decimal(38,2), b decimal(38,2)")

    quotients = df.select(*[divide_half_up(df.a, df.b, places) for places in (1, 10)])

    assert collect_rows(quotients) == [
        tuple(
            round_half_up(Fraction(a, b), places) if b else None for places in (1, 10)
        )
        for a, b in pairs
    ]


def test_mean_percent_is_exact_regardless_of_partitioning(spark):
    rng = random.Random(2)
    unscaled = [rng.randrange(-(10**9), 10**9) for _ in range(999)]
    df = spark.createDataFrame(
        [(None,), *[(value / 10**4,) for value in unscaled]], "x double"
    )
    expected = round_half_up(Fraction(sum(unscaled), len(unscaled) * 10**4), 10)

    for num_partitions in (1, 7):
        assert collect_rows(df.repartition(num_partitions).agg(mean_percent("x"))) == [
            (expected,)
        ]


def test_compounding(spark):
    cases = {
        (20.0, 0.10, 24): 196.99,
        (20.0, 0.10, 0): 20.0,
        (0.25, -0.5, 1): 0.12,
        (20.0, 0.10, -1): None,
        (20.0, -1.0, 2): None,
        (20.0, math.nan, 0): None,
        (20.0, 1e300, 2): None,
        (None, 0.10, 2): None,
    }
    df = spark.createDataFrame(list(cases), "principal double, rate double, years int")

    results = df.select(compounded(df.principal, df.rate, df.years))

    assert [value for (value,) in collect_rows(results)] == list(cases.values())
