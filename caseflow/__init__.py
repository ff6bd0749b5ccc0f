"""Lifecycle analytics for insolvency court cases, on Spark."""

__version__ = "0.1.0"
