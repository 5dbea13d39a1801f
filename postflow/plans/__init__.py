"""Batch jobs and reports, built from the operators.

Each job takes DataFrames (and, where it writes, a folder) and returns a
DataFrame; the functions in ``postflow.queries`` bind them to stored tables.
"""
