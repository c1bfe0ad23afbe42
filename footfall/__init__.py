"""Customer-behaviour analytics for application access logs, built on Apache Spark."""

__version__ = "0.3.0"
