"""lakeworks: batch and streaming data jobs for trip, retail, payments and cleaning workloads.

Every operator is a plain function over Spark DataFrames, so it composes with
``DataFrame.transform`` and leaves planning to Catalyst. ``lakeworks.plans``
holds the end-to-end jobs; each takes a session and the folder that holds the
input tables.
"""

__version__ = "0.1.0"
