"""Spark-native analytics for electricity-meter fleets.

Operators are plain functions from DataFrame to DataFrame, keyed by meter
(``device_id``), so they work the same on one meter or on millions of them:
validation and cleaning with an audit trail, consumption aggregates, peaks,
cost, leakage-free forecasting features, MLlib load forecasting, an isolation
forest for abnormal consumption, and Structured Streaming ingest.
"""

__version__ = "0.1.0"
