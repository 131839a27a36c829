"""Spark analytics for the service logs and infrastructure metrics of an online shop."""

__version__ = "0.1.0"
