"""Mortgage credit-risk analytics on Spark.

Loads loan origination and monthly servicing records, profiles the portfolio,
builds the labelled per-loan training table, trains and evaluates foreclosure
cost models and scores loan applications in batches or as a stream.
"""

__version__ = "0.1.0"
