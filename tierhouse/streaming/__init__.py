"""Structured Streaming jobs that keep warehouse layers up to date without a lookback window."""
