"""Structured Streaming operators and the shared runner for streaming jobs."""
