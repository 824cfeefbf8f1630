"""Batch jobs: extract, clean, load, report, and the full refresh that runs them in sequence."""
