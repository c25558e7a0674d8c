"""Machine learning models for anomaly detection, classification, forecasting and peer grouping.

All training and scoring runs in Spark. Each model is a small set of parameters, stored as a
single-row Parquet table and applied as a SQL expression, so scoring needs no Python on executors.
"""
