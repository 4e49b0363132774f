"""Data sources: stored tables, landing folders, message topics and synthetic sensor data."""
