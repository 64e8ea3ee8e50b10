"""Real-time order, kitchen and delivery analytics on Apache Spark."""

__version__ = "0.1.0"
