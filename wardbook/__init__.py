"""Wardbook: clean, store and analyse a hospital group's records on Spark."""

__version__ = "0.1.0"
