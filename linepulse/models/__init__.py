"""Risk, forecasting, clustering and root cause models trained on the event archive."""
