"""Table-level operators. Each takes and returns DataFrames, with business constants as parameters."""
