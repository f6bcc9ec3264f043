"""Lectern: collect, clean, profile and model student reviews of professors on Apache Spark."""

__version__ = "0.1.0"
