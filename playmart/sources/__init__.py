"""Readers for the raw catalog, activity log, JSON-lines and CSV inputs."""
