"""End-to-end jobs that build snapshots from sources and forecasts from snapshots."""
