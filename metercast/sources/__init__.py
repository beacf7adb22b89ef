"""Table readers and writers with explicit schemas."""
