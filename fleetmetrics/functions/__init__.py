"""Column expressions for metric names, timestamps, JSON, URLs and the Prometheus text format."""
