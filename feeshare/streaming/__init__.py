"""Structured Streaming versions of the storage load and of the fee
attribution."""
