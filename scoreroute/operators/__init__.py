"""DataFrame operators: routing, regrouping, deduplication, latest-state merges and profiles."""
