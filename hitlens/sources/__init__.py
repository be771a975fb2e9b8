"""Readers and writers: the input tables, collector XML, the stored hits, JDBC, CSV, text."""
