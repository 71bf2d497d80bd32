"""Models trained on traffic data: forecasting, imputation, clustering, anomaly scoring and smoothing."""
