"""Footfall: e-commerce event analytics on Spark, from the raw export to marts and reports."""

__version__ = "0.1.0"
