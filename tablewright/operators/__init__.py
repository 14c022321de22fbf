"""DataFrame operators: cleaning, profiling, statistics, ranking and joins."""
