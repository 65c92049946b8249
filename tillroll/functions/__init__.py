"""Column expressions shared by all jobs: money, dates, text, measures and sketches."""
