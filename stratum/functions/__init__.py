"""Column-level helpers: rounding, fixed-width slicing, time parsing."""
