"""Structured Streaming jobs that update the warehouse as data arrives, rather than in a nightly batch.

Redelivered and corrected records can arrive weeks late, so no job uses a watermark or drops late data. Results are
independent of arrival order, batch sizes and restarts.
"""
