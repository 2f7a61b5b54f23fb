"""Table operators. Each takes and returns DataFrames; the caller decides where results are stored."""
