"""Incremental updates to silver and gold from new deliveries, without a full reload."""
