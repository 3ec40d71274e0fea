"""Batch jobs that read from an input location and publish their results under an output directory.

Each job writes to its own subdirectories, so all jobs can share one output directory and read each other's results.
"""
