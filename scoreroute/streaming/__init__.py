"""Structured Streaming jobs: routed messages, counts and latest maps kept current from a score stream."""
