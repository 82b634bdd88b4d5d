"""Column expressions shared by the table jobs: cleaning, rounding, statistics."""
