"""estatekit: batch data maintenance and reporting for a property agency, on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``), column
expressions (``functions``), readers and writers (``sources``), end-to-end jobs over
a folder of tables (``plans``) and Structured Streaming versions of the incremental
jobs (``streaming``).
"""

__version__ = "0.1.0"
