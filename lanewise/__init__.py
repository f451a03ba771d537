"""Shipment warehouse and delivery-SLA analytics on Apache Spark.

``functions`` holds column expressions, ``sources`` reads and writes tables, and ``operators``
transforms DataFrames. ``plans``, ``models`` and ``streaming`` combine them into jobs.
"""

__version__ = "0.1.0"
