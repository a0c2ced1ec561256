"""Scans and sinks: archives, rasters, weather responses, features, writers."""
