"""DataFrame-to-DataFrame operators: preparing, profiling and mining baskets."""
