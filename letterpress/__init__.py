"""letterpress: Spark jobs for mail archives, metric reports, user lists and ride streams.

Every job is a function from DataFrames to a DataFrame built only from Spark's
own column expressions, joins and aggregations, so the same code runs on a
laptop and on a cluster. See the README for the list of jobs.
"""

__version__ = "0.1.0"
