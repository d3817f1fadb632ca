"""Cluster tickers by risk profile with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.models.linear import with_feature_vector
from candlemill.sources.stored import materialize

MIN_BARS = 60

_FEATURES = ["median_volatility", "median_move", "down_share"]


def risk_clusters(bars: DataFrame, num_clusters: int = 4, seed: int = 0) -> DataFrame:
    """Cluster tickers by median volatility, median absolute change and fraction of down days.

    The three features are standardized so that they have equal weight. Cluster IDs are ordered
    from lowest to highest volatility.
    """
    profiles = materialize(_build_risk_profiles(bars))
    # MLlib's k-means requires at least two distinct points.
    has_distinct_points = " OR ".join(
        f"min({name}) < max({name})" for name in _FEATURES
    )
    if not profiles.selectExpr(has_distinct_points).first()[0]:
        return profiles.withColumn("cluster_id", F.lit(0))

    vectors = with_feature_vector(profiles, _FEATURES)
    scaler = StandardScaler(
        withMean=True, inputCol="features", outputCol="standardized"
    )
    standardized = scaler.fit(vectors).transform(vectors)
    k_means = KMeans(
        featuresCol="standardized", k=num_clusters, seed=seed, maxIter=200, tol=1e-3
    )
    model = k_means.fit(standardized)

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    ranks = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    clustered = model.transform(standardized)
    return clustered.select(
        "ticker", *_FEATURES, F.get(ranks, "prediction").alias("cluster_id")
    )


def _build_risk_profiles(bars: DataFrame) -> DataFrame:
    """Compute risk features per ticker. Exact medians are cheap with at most one bar per date."""
    return (
        bars.filter("volatility_pct IS NOT NULL AND daily_pct_change IS NOT NULL")
        .repartition("ticker")
        .groupBy("ticker")
        .agg(
            F.expr("count(*) AS bar_count"),
            F.expr("median(double(volatility_pct)) AS median_volatility"),
            F.expr("median(abs(double(daily_pct_change))) AS median_move"),
            F.expr("avg(double(daily_pct_change < 0)) AS down_share"),
        )
        .filter(F.col("bar_count") >= MIN_BARS)
        .select("ticker", *_FEATURES)
    )
