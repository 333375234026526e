"""Turns the telemetry of a fleet of Spark applications into metrics, pushes and reports."""

__version__ = "0.1.0"
