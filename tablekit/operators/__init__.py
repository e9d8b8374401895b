"""DataFrame-in, DataFrame-out operators: packed records, profiles, rows, versions, sketches."""
