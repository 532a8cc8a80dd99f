"""Tillstar: a marketplace data warehouse on Apache Spark.

It loads and cleans a shop's extracts, publishes a star schema with validated keys, and provides
batch and streaming analytics on orders, payments, deliveries and buyers.
"""

__version__ = "0.1.0"
