"""The analyses of the three families. Each takes DataFrames and returns a lazy DataFrame."""
