"""Tests for model accuracy on held-out data and the absence of data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from candlemill.datasets import Datasets
from candlemill.defaults import TEST_START
from candlemill.models import breakouts, industries, suspects, volatility
from candlemill.operators.vectors import build_change_vectors
from candlemill.plain_sql import with_shared_ctes
from candlemill.plans import learning
from candlemill.schemas import BAR_KEY, PRICES
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.markets import make_bar, day, write_market

VOLATILITY_CASES_SQL = with_shared_ctes(
    """SELECT ticker, trade_date, volatility_pct, lag(volatility_pct) OVER history AS previous_pct
    FROM bars WHERE volatility_pct IS NOT NULL
    WINDOW history AS (PARTITION BY ticker ORDER BY trade_date)
    QUALIFY row_number() OVER history > 10 AND trade_date >= DATE '2024-07-01'"""
)
BREAKOUT_CASES_SQL = with_shared_ctes(
    """SELECT ticker, trade_date, side IS NOT NULL AS broke_out FROM bars
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY trade_date) > 10
        AND close_price IS NOT NULL AND frame_closes >= 2 AND trade_date >= DATE '2024-07-01'"""
)
RISK_PROFILES_SQL = with_shared_ctes(
    """SELECT ticker, median(volatility_pct::DOUBLE) AS median_volatility,
        median(abs(daily_pct_change)::DOUBLE) AS median_move,
        avg((daily_pct_change < 0)::INT) AS down_share
    FROM bars WHERE volatility_pct + daily_pct_change IS NOT NULL
    GROUP BY ticker HAVING count(*) >= 60"""
)
LABELS_SQL = with_shared_ctes(
    """SELECT ticker, industry FROM bars WHERE year(trade_date) = 2024
    GROUP BY ALL HAVING count(daily_pct_change) >= 60"""
)


@pytest.fixture(scope="module")
def data(spark, sample_dir) -> Datasets:
    return Datasets(spark, sample_dir)


def test_volatility_forecast_beats_both_baselines(spark, sample_dir, tmp_path):
    result_df = learning.volatility_forecast(spark, sample_dir, str(tmp_path))

    assert_matches_sql(
        result_df.drop("predicted_pct"), sample_dir, VOLATILITY_CASES_SQL
    )
    predictions = result_df.drop(*BAR_KEY).toPandas().astype(float)
    metrics = pd.read_parquet(tmp_path / "volatility_forecast_quality").iloc[0]
    mae = predictions.sub(predictions["volatility_pct"], axis=0).abs().mean()
    assert metrics["model_error"] == pytest.approx(mae["predicted_pct"])
    assert metrics["previous_bar_error"] == pytest.approx(mae["previous_pct"])
    assert metrics["model_error"] < min(
        0.9 * mae["previous_pct"], metrics["training_mean_error"]
    )


def test_breakout_forecast_has_high_auc_and_beats_baseline_brier_score(
    spark, sample_dir, tmp_path
):
    result_df = learning.band_breakout_forecast(spark, sample_dir, str(tmp_path))

    assert_matches_sql(result_df.drop("probability"), sample_dir, BREAKOUT_CASES_SQL)
    predictions = result_df.toPandas()
    metrics = pd.read_parquet(tmp_path / "band_breakout_forecast_quality").iloc[0]
    pos_ranks = predictions["probability"].rank()[predictions["broke_out"]]
    n_pos = predictions["broke_out"].sum()
    auc = (
        (pos_ranks.sum() - n_pos * (n_pos + 1) / 2) / n_pos / (len(predictions) - n_pos)
    )
    brier_score = ((predictions["probability"] - predictions["broke_out"]) ** 2).mean()
    assert auc > 0.7
    assert metrics["area_under_curve"] == pytest.approx(auc, abs=1e-3)
    assert metrics["model_error"] == pytest.approx(brier_score)
    assert metrics["model_error"] < metrics["training_share_error"]


@pytest.mark.parametrize(
    "model", [volatility, breakouts], ids=["volatility", "breakouts"]
)
def test_forecast_has_no_lookahead_bias(data, model):
    cutoff = date(2024, 9, 10)
    scale = F.when(F.col("trade_date") >= cutoff, F.dayofmonth("trade_date")).otherwise(
        1
    )
    perturbed_df = data.bars.withColumns(
        {name: F.col(name) * scale for name in ("close_price", "volatility_pct")}
    )

    def collect_predictions_through_cutoff(bars_df):
        predictions_df, _ = model.forecast(bars_df, TEST_START)
        filtered_df = predictions_df.where(F.col("trade_date") <= cutoff)
        return collect_rows(filtered_df.select(*BAR_KEY, predictions_df.columns[-1]))

    expected = collect_predictions_through_cutoff(data.bars)
    assert max(trade_date for _, trade_date, _ in expected) == cutoff
    assert_same_rows(collect_predictions_through_cutoff(perturbed_df), expected)


@pytest.mark.parametrize(
    ("job", "cases"),
    [
        (learning.volatility_forecast, VOLATILITY_CASES_SQL),
        (learning.band_breakout_forecast, BREAKOUT_CASES_SQL),
        (learning.company_risk_clusters, RISK_PROFILES_SQL),
        (learning.industry_imputation, LABELS_SQL),
    ],
    ids=["volatility", "breakouts", "risk", "industries"],
)
def test_edge_cases_get_non_null_predictions(spark, awkward_dir, job, cases):
    result_df = job(spark, awkward_dir)

    prediction_col = result_df.columns[-1]
    assert_matches_sql(result_df.drop(prediction_col), awkward_dir, cases)
    assert result_df.toPandas()[prediction_col].notna().all()


@pytest.mark.parametrize(
    "first_day", [150, 171, 200], ids=["flat past", "one case", "no past"]
)
def test_single_constant_price_ticker_gets_predictions(spark, tmp_path, first_day):
    flat_bars = [
        make_bar("A", day(offset), 5.0, 5.0) for offset in range(first_day, 270)
    ]
    data_dir = write_market(tmp_path, price_bars=flat_bars)

    for job in (learning.volatility_forecast, learning.band_breakout_forecast):
        predictions = job(spark, data_dir).toPandas().iloc[:, -1]
        assert len(predictions) >= 60
        assert predictions.between(0, 0.5).all()


def test_single_ticker_yields_one_cluster_and_no_predicted_industry(spark, tmp_path):
    flat_bars = [make_bar("A", day(offset), 5.0, 5.0) for offset in range(60)]
    data_dir = write_market(
        tmp_path, price_bars=flat_bars, companies=[("A", "Mills", 1)]
    )

    assert collect_rows(learning.company_risk_clusters(spark, data_dir)) == [
        ("A", 0, 0, 0, 0)
    ]
    assert collect_rows(learning.industry_imputation(spark, data_dir)) == [
        ("A", "Mills", None)
    ]


def test_industry_imputation_uses_only_labels_of_other_tickers(spark, tmp_path):
    flat_bars = [
        make_bar(ticker, day(offset), 5.0, 5.0)
        for ticker in "ABC"
        for offset in range(60)
    ]
    companies = [("A", "Banks", 1), ("B", "Mills", 1)]
    data_dir = write_market(tmp_path, price_bars=flat_bars, companies=companies)

    predictions_df = learning.industry_imputation(spark, data_dir).drop("industry")

    assert dict(collect_rows(predictions_df)) == {
        "A": "Mills",
        "B": "Banks",
        "C": "Banks",
    }


def test_predicts_high_volatility_for_consistently_volatile_ticker(spark, tmp_path):
    swings = {"CALM": 2, "LIVELY": 10, "WILD": 80}
    bars = [
        make_bar(t, day(n), 100, 100 + swings[t] + n % 3)
        for t in swings
        for n in range(190)
    ]

    predictions_df = learning.volatility_forecast(
        spark, write_market(tmp_path, price_bars=bars)
    )

    assert (
        predictions_df.where("ticker = 'WILD'")
        .toPandas()["predicted_pct"]
        .between(70, 90)
        .all()
    )


def test_handles_fewer_distinct_profiles_than_clusters(spark, tmp_path):
    closes = {"A": 5.0, "B": 5.0, "C": 6.0}
    bars = [
        make_bar(ticker, day(n), 5.0, close)
        for ticker, close in closes.items()
        for n in range(60)
    ]

    clusters_df = learning.company_risk_clusters(
        spark, write_market(tmp_path, price_bars=bars)
    )

    assert dict(collect_rows(clusters_df.select("ticker", "cluster_id"))) == {
        "A": 0,
        "B": 0,
        "C": 1,
    }


def test_industry_imputation_exceeds_accuracy_threshold(spark, sample_dir, tmp_path):
    labelled = (
        learning.industry_imputation(spark, sample_dir, str(tmp_path))
        .toPandas()
        .dropna()
    )

    metrics = pd.read_parquet(tmp_path / "industry_imputation_quality").iloc[0]
    accuracy = (labelled["industry"] == labelled["predicted_industry"]).mean()
    assert accuracy > 0.8
    assert list(metrics) == pytest.approx([len(labelled), accuracy])


def test_predicted_industry_is_independent_of_own_label_and_block_size(data):
    vectors_df = build_change_vectors(data.bars, 2024)

    def collect_predictions(companies_df, **options) -> dict[str, str]:
        predictions_df, _ = industries.predict(vectors_df, companies_df, **options)
        return dict(collect_rows(predictions_df.drop("industry")))

    expected = collect_predictions(data.companies)
    ticker = min(expected)
    perturbed_label = F.when(F.col("ticker") == ticker, "Unique").otherwise(
        F.col("industry")
    )

    assert (
        collect_predictions(data.companies.withColumn("industry", perturbed_label))[
            ticker
        ]
        == expected[ticker]
    )
    assert collect_predictions(data.companies, block_size=4) == expected


def test_risk_clusters_are_compact_and_ordered_by_volatility(spark, sample_dir):
    profiles = (
        learning.company_risk_clusters(spark, sample_dir).toPandas().set_index("ticker")
    )

    cluster_ids = profiles.pop("cluster_id")
    scaled_features = (profiles - profiles.mean()) / profiles.std(ddof=0)
    centroids = scaled_features.groupby(cluster_ids).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert centroids["median_volatility"].is_monotonic_increasing
    assert (sq_distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert (
        sq_distances[np.arange(len(cluster_ids)), cluster_ids].sum()
        <= 0.5 * (scaled_features**2).sum().sum()
    )


@pytest.mark.parametrize(
    ("columns", "factor"),
    [(PRICES, 10), (["high_price"], 3), (["adj_close"], 0.5), (["volume"], 100_000)],
    ids=["whole bar", "high", "adjusted close", "volume"],
)
def test_flags_injected_anomalies_that_pass_validation(data, columns, factor):
    """The errors are made up for the test."""
    is_injected = F.pmod(F.hash(*BAR_KEY), F.lit(200)) == 0
    scale = F.when(is_injected, factor).otherwise(1)
    corrupted_df = data.bars.withColumns(
        {name: F.col(name) * scale for name in columns}
    )

    scores = (
        suspects.suspect_scores(corrupted_df)
        .withColumn("planted", is_injected)
        .toPandas()
    )

    flag_rates = scores.groupby("planted")["is_suspect"].mean()
    assert len(scores) == data.bars.count()
    assert np.isfinite(scores["score"]).all()
    assert flag_rates[True] > 0.95
    assert flag_rates[False] < 0.005
