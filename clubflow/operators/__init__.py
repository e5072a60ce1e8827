"""General DataFrame operators: latest-per-key, lookups, profiling, components."""
