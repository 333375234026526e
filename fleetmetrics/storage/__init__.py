"""Storage for job outputs: shared scratch space and incrementally loaded tables."""
