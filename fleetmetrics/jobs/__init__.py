"""Batch jobs that read from an input directory and write results to an output directory."""
