"""Domain-agnostic operators on keyed DataFrames."""
