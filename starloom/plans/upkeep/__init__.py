"""Warehouse maintenance: erasure, storage, freshness, lineage and delivery quality gates."""
