"""Models trained on the readings: linear regression, forecasts, clustering and anomaly scoring."""
