"""Numpy routines that the operators call inside tasks, on a batch of short series at a time."""
