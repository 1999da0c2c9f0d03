"""Structured Streaming jobs that incrementally update reports and tables as snapshots arrive."""
