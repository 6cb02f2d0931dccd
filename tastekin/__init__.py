"""Neighbourhood collaborative filtering on Spark, from stored pages and logs to ranked lists."""

__version__ = "0.1.0"
