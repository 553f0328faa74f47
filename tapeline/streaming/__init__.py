"""Structured Streaming jobs for ingestion and continuously updated results.

Each function returns a :class:`~tapeline.streaming.jobs.StreamJob` that can process all available input
or run until stopped. When restarted with the same directories, it resumes without data loss or duplicates.
"""
