"""carepulse: patient-portal engagement analytics on Apache Spark.

Every operator is a function from DataFrames to a DataFrame (or a small job
that writes tables), so Catalyst plans the whole computation and the work
spreads over the cluster with the data.
"""

__version__ = "0.1.0"
