"""tidemark: a Spark-native store for vessel position reports.

Reports from ship transponders are ingested in batches or as a stream, validated,
deduplicated by (mmsi, datetime), stored as time-partitioned Parquet and queried by
time, vessel, rectangle and polygon. Maintenance jobs remove reports outside a
geofence after a grace period, store the rest in spatial order, merge hourly
partitions into daily ones and expire old partitions.

Everything runs as DataFrame / Spark SQL / Structured Streaming plans.
"""

__version__ = "0.1.0"
