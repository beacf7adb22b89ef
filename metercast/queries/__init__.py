"""Predefined queries with the signature (spark, data_dir), each paired with equivalent SQL where possible."""
