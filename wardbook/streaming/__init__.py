"""Structured Streaming jobs that incrementally update tables and reports.

No job uses a watermark, because rows can arrive over a year late and must still be included.
"""
