"""Skew-resistant building blocks for operations that would otherwise run a group in a single task.

A single material, film or file name can account for a large share of all rows. Each operation here
returns exact results while keeping the work per task bounded.
"""
