"""Medallion layers: bronze (raw ingestion), silver (cleaning) and gold (star schema)."""
