"""Structured Streaming versions of the ingestion and scoring jobs.

These jobs do not use watermarks, because duplicate and late rows must be handled regardless of their delay.
Results are independent of arrival order and micro-batch boundaries, and restarting from the same folder
neither loses nor duplicates rows.
"""
