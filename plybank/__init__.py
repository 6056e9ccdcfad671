"""Build and analyse a data warehouse of chess games from two sites with Apache Spark."""

__version__ = "0.1.0"
