"""Drill-down analyses of the headline metrics: time series, sector breakdowns and unmatched facilities."""
