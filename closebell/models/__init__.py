"""Statistical models over the stored bars: co-movement, risk profiles, forecasts and outlier scores."""
