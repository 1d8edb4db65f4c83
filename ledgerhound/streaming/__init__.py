"""Structured Streaming jobs that process incoming files, transactions and scores."""
