"""Runnable jobs: each takes a SparkSession and the folder of input tables.

A job reads the whole input tables it needs, runs the operators, performs the
writes its tables need (Bronze/Silver appends, Gold replaces) and
returns the resulting DataFrame.
"""
