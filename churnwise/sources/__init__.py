"""Scans of the service's stored tables and raw files."""
