"""Quarterly company filings and daily share prices on Apache Spark."""

__version__ = "0.1.0"
