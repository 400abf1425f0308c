"""Scans and sinks: landed vendor files, the bar store and the report store."""
