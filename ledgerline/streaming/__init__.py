"""Structured Streaming jobs over the delivery ledger."""
