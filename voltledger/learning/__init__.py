"""Models trained on sessions: predictions at plug-in, forecasts, clustering and fault scores."""
