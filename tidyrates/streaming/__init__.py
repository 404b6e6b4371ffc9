"""Structured Streaming jobs over the incremental quote feed."""
