"""Analyses of the results table by material (pellet), film (extrusion) and operator.

Each analysis is a DataFrame transformation, followed by a query wrapper that takes
`(spark, data_dir)` and runs it on the tables in that directory. Input rows are not deduplicated.
"""
