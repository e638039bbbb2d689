"""Telemetry validation, routing, alerting, storage and analysis on Apache Spark."""

__version__ = "0.1.0"
