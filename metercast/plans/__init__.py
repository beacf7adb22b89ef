"""End-to-end jobs that read from a store, apply operators and write the results."""
