"""Exchange market data on Spark: ingestion, order books, quality checks and research tables."""

__version__ = "0.1.0"
