"""Starloom builds a validated star schema from raw CRM and ERP extracts using Spark."""

__version__ = "0.1.0"
