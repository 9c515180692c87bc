"""DataFrame operators: each takes and returns DataFrames and writes nothing."""
