"""Machine learning on tables, message streams and directed graphs with Apache Spark."""

__version__ = "0.1.0"
