"""Keeping the ledger and the monthly report current as statements arrive:
batch refreshes by export file, and Structured Streaming jobs."""
