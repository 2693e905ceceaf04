"""tidemark: change-data-capture and event-stream analytics on Spark.

The library turns table snapshots and change logs into typed before/after
events, publishes and reads them as keyed, ordered, schema-versioned topics,
maintains and validates keyed tables, applies bulk edits to JSON entitlement
documents and rolls labelled broker metrics up over time.  Every operator is
a DataFrame -> DataFrame function, so batch and streaming share one code path.
"""

__version__ = "0.1.0"
