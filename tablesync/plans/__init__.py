"""Whole jobs over the input tables: syncs, backfills, reports and repairs.

Every job takes a SparkSession and the folder holding the input tables and
returns its result as a DataFrame.
"""
