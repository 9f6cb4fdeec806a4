"""Column-level helpers shared by the operators: rounding, bands and joins."""
