"""The three report views and the metrics for each chart of the trade dashboard."""
