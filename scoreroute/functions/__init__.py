"""Column-level helpers: map reshaping, item structs, UTC time buckets and key folding."""
