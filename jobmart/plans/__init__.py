"""Batch jobs that load, normalize, validate and export postings.

Each job takes a SparkSession and a ``source`` directory to read tables from, and returns a DataFrame. Jobs that
write tables also take a ``target`` directory; without one, they do a dry run in a temporary directory.
"""
