"""roadpulse: road-traffic sensor analytics on Apache Spark.

Decodes and validates JSON sensor readings (batch or streaming), lands them in a
JSON-lines lake partitioned by day and zone, classifies congestion and maintains
zone, road, hourly and hotspot metrics, alerts and data-quality reports.

Every transform is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so the same code runs in batch jobs and in Structured Streaming.
"""

__version__ = "0.1.0"
