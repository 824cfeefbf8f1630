"""Exploratory queries on the cleaned tables, which also serve as usage examples for the library."""
