"""Cleaning, warehousing and analytics for ride-hailing data on Apache Spark."""

__version__ = "0.1.0"
