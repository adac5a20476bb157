"""ML models: isolation forests, sensor climate clustering, forecasting and sequence patterns."""
