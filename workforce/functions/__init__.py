"""Column expressions shared by the jobs: rounding, dates, text and labels."""
