"""DataFrame-to-DataFrame operators: dedup, geo lookup, reports, keyed changes, social graph."""
