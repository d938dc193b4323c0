"""Structured Streaming jobs: check-ins, the upload ledger and uploaded member files."""
