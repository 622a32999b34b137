"""Jobs: each reads the input tables of a directory and returns a DataFrame.

Every job takes the Spark session and the directory of the input tables,
plus keyword parameters with the monthly run's defaults (reference date
2026-07-01, product ``paket``).
"""
