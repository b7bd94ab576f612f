"""Models built on historical data: forecasting, clustering, similarity search and anomaly detection."""
