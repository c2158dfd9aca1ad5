"""latewing: predict late flight arrivals and monitor the predictions with Spark.

The package is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column expressions (``functions``), readers and writers (``sources``), batch
jobs (``plans``) and Structured Streaming jobs (``streaming``).
"""

__version__ = "0.1.0"
