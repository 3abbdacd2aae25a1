"""Foreign-trade analytics on Spark: yearly loads, a star schema and the reports built on it."""

__version__ = "0.1.0"
