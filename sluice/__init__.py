"""sluice: raw JSON event streams → analytics-ready tables on Spark.

Two pipelines share one set of DataFrame transforms for batch and Structured
Streaming: cloud audit logs ingested into a time-clustered event table, and
sensor telemetry taken through bronze, quarantine, silver and gold tables.
"""

__version__ = "0.1.0"
