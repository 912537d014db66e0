"""Profiles of the raw extracts that surface data quality issues and preview cleaning results."""
