"""Ingest, store and analyse an exchange's trade feed with Spark."""

__version__ = "0.1.0"
