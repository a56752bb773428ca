"""shopflow: e-commerce event analytics on Spark.

Ingests JSON shop events into a Parquet lake, computes activity, revenue,
product, user and funnel metrics, keeps live figures current with Structured
Streaming, and answers time-range queries over a point store that holds both
the batch and the live layer.
"""

__version__ = "0.1.0"
