"""Credit-risk features, data profiles and default models on Apache Spark."""

__version__ = "0.2.0"
