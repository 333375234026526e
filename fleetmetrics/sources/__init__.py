"""Readers and parsers for all telemetry input formats."""
