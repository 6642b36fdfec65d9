"""Structured Streaming jobs that incrementally update keyed tables as readings and forecasts arrive."""
