"""Cleaning, validation, matching and loading of messy feeds on Apache Spark."""

__version__ = "0.1.0"
