"""Structured Streaming jobs over ledger lines as they land."""
