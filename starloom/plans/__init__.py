"""Batch pipelines for the warehouse, with one package per subject area.

In each package, ``jobs`` holds the entry points, which take a SparkSession and an input directory.
The other modules implement the logic as DataFrame transformations.
"""
