"""Ingestion steps, each implemented as a DataFrame transformation.

Each report stays in a single row, with its records in arrays, until it is accepted or rejected. As
a result the steps need no shuffle, failures are isolated per file, and batch and streaming jobs
share the same code.
"""
