"""DataFrame operators: series windows, as-of and band joins, rank statistics."""
