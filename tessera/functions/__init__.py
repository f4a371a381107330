"""Column expressions shared by the jobs: exact rounding, title cleaning, hashing."""
