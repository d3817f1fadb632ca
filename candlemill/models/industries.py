"""Predict a ticker's industry from its price changes with a nearest-centroid classifier.

Each industry's centroid (``pattern``) is the sum of its tickers' scaled daily changes, and a ticker
is assigned to the centroid with the highest cosine similarity. A labelled ticker is first
subtracted from its own industry's centroid (leave-one-out) to prevent label leakage.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.operators.listing import with_known_industry
from candlemill.operators.vectors import BLOCK_TICKERS, to_matrix
from candlemill.sources.stored import materialize

# Scale changes to thousandths of the ticker's median absolute change, clipped at twice that median.
# They are rounded to whole numbers so that subtracting a ticker from a sum is exact.
_SCALED_CHANGES = """transform(
    changes, change -> rint(1000 * greatest(-2, least(2, change / median_move))))"""
_MEDIAN_MOVE = """greatest(
    1, sort_array(transform(changes, change -> abs(change)))[int(size(changes) / 2)])"""


def predict(
    vectors: DataFrame, companies: DataFrame, block_size: int = BLOCK_TICKERS
) -> tuple[DataFrame, DataFrame]:
    """Predict each ticker's industry from the other tickers' labels, or null if there are none.

    Returns the predictions and one row with their accuracy on the labelled tickers. Tickers and
    centroids are compared block by block, so neither side has to fit in one task or a broadcast.
    """
    labelled = with_known_industry(vectors, companies)
    with_median = materialize(labelled.withColumn("median_move", F.expr(_MEDIAN_MOVE)))
    tickers = with_median.withColumn("changes", F.expr(_SCALED_CHANGES)).drop(
        "median_move"
    )
    counts = tickers.agg(F.count("*"), F.count_distinct("industry")).first()
    num_ticker_blocks, num_centroid_blocks = (
        max(1, math.ceil(n / block_size)) for n in counts
    )

    tiled_tickers = tickers.withColumn(
        "row", _block_id("ticker", num_ticker_blocks)
    ).withColumn("column", _explode_block_ids(num_centroid_blocks))
    tiled_centroids = (
        _compute_centroids(tickers)
        .withColumn("row", _explode_block_ids(num_ticker_blocks))
        .withColumn("column", _block_id("pattern", num_centroid_blocks))
    )
    nearest = (
        tiled_tickers.groupBy("row", "column")
        .cogroup(tiled_centroids.groupBy("row", "column"))
        .applyInPandas(
            _find_nearest_centroids, "ticker string, pattern string, distance double"
        )
        .groupBy("ticker")
        .agg(
            F.min(F.struct("distance", "pattern"))["pattern"].alias(
                "predicted_industry"
            )
        )
    )
    predictions = materialize(
        tickers.select("ticker", "industry").join(nearest, "ticker", "left")
    )
    accuracy = predictions.selectExpr(
        "count(industry) AS labelled_count",
        "avg(double(industry = predicted_industry)) AS accuracy",
    )
    return predictions, accuracy


def _compute_centroids(tickers: DataFrame) -> DataFrame:
    """Return each industry's vector and ticker ``count``, aggregating by day to avoid skew."""
    members = tickers.where("industry IS NOT NULL").withColumnRenamed(
        "industry", "pattern"
    )
    points = members.selectExpr(
        "pattern", "inline(arrays_zip(days, changes)) AS (day, change)"
    )
    sums = points.groupBy("pattern", "day").agg(F.sum("change").alias("change"))
    vectors = sums.groupBy("pattern").agg(
        F.collect_list(F.struct("day", "change")).alias("points")
    )
    centroids = vectors.join(members.groupBy("pattern").count(), "pattern")
    return centroids.selectExpr(
        "pattern", "count", "points.day AS days", "points.change AS changes"
    )


def _find_nearest_centroids(
    tickers: pd.DataFrame, patterns: pd.DataFrame
) -> pd.DataFrame:
    if tickers.empty or patterns.empty:
        return pd.DataFrame(columns=["ticker", "pattern", "distance"])
    patterns = patterns.sort_values("pattern")
    industries = patterns["pattern"].to_numpy()
    changes = np.nan_to_num(to_matrix(tickers["days"], tickers["changes"]))
    centroids = np.nan_to_num(to_matrix(patterns["days"], patterns["changes"]))

    dot_products = changes @ centroids.T
    norms = np.tile(np.linalg.norm(centroids, axis=1), (len(changes), 1))
    ticker_idx, industry_idx = np.nonzero(
        tickers["industry"].to_numpy()[:, None] == industries
    )
    leave_one_out = centroids[industry_idx] - changes[ticker_idx]
    dot_products[ticker_idx, industry_idx] = (changes[ticker_idx] * leave_one_out).sum(
        axis=1
    )
    norms[ticker_idx, industry_idx] = np.linalg.norm(leave_one_out, axis=1)

    # Rank zero-norm centroids last, and exclude a ticker's own industry if it is the only member.
    max_distance = np.full_like(dot_products, np.finfo(float).max)
    distance = np.divide(-dot_products, norms, out=max_distance, where=norms > 0)
    is_singleton = patterns["count"].to_numpy()[industry_idx] == 1
    distance[ticker_idx[is_singleton], industry_idx[is_singleton]] = np.inf
    nearest = {
        "pattern": industries[distance.argmin(axis=1)],
        "distance": distance.min(axis=1),
    }
    return tickers[["ticker"]].assign(**nearest)[np.isfinite(nearest["distance"])]


def _block_id(key: str, num_blocks: int) -> Column:
    return F.pmod(F.hash(key), F.lit(num_blocks))


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
