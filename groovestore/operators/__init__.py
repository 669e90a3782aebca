"""DataFrame operators: pagination chain, item feed, validation, merges, graphs."""
