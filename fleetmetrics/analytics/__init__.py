"""Analytics over historical fleet telemetry, which a gateway alone cannot provide."""
