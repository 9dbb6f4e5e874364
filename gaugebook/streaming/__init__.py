"""Structured Streaming jobs. Each can be stopped and restarted without data loss or duplicates.

A job started without an `interval` processes the available input and then stops.
"""
