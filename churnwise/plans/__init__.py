"""Composite jobs: the report catalog, the audits and report publishing."""
