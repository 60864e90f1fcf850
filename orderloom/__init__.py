"""orderloom: order-book replay datasets from raw market archives, built on Spark DataFrames.

The package turns raw prediction-market and exchange archives into ordered,
depth-limited book event tables, derives contract schedules and lifecycle
events, tracks raw-data coverage and scores rebuilt books against live
captures.  Every job is a DataFrame -> DataFrame function, so one Spark job
covers many instruments, targets and days at once.
"""

__version__ = "0.1.0"
