"""Spark jobs that turn landed music-chart, video and catalogue responses into clean tables."""

__version__ = "0.1.0"
