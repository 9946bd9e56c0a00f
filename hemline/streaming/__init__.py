"""Structured Streaming jobs that incrementally update totals, series, scores and forecasts."""
