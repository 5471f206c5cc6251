"""Spark jobs for food-delivery marketplace data.

Every job takes a ``SparkSession`` and a source: an export directory, a store directory or a
``Tables`` collection of DataFrames. See the README for the list of jobs.
"""

__version__ = "0.1.0"
