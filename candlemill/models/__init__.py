"""Models trained on bar data: forecasting, labeling, clustering and outlier scoring."""
