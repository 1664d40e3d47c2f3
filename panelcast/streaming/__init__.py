"""Structured Streaming jobs that incrementally update totals, panels, alerts and forecasts.

There are no watermarks: late data is always accepted and updates the period it belongs to.
Totals, panels and forecasts are partitioned tables; each batch rewrites only affected partitions.
Alerts and statuses use small stateful aggregations; on a cluster, use the RocksDB state store.
"""
