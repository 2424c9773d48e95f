"""Daily CSV ingestion and order reporting for a delivery business, on Spark."""

__version__ = "0.1.0"
