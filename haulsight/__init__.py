"""Telemetry analytics for heavy-equipment fleets on Apache Spark."""

__version__ = "0.1.0"
