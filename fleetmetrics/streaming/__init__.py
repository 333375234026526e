"""Restartable streaming queries that update tables incrementally as telemetry arrives."""
