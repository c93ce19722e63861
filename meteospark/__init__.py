"""Spark jobs that estimate wind and solar power potential from weather readings."""

__version__ = "0.1.0"
