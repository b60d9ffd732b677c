"""DataFrame building blocks. Each operator takes and returns DataFrames and
leaves physical planning (shuffle strategy, join algorithm, pushdown) to
Catalyst and adaptive execution."""
