"""Load, monitor and analyse basketball statistics with Apache Spark."""

__version__ = "0.1.0"
