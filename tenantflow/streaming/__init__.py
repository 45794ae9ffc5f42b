"""Structured Streaming jobs that keep rollups and the ledger current."""
