"""Batch jobs that take their input and output locations as arguments."""
