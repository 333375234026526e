"""Baselines and predictive models trained on historical fleet metrics."""
