"""Column expressions shared by the jobs (text, dates, sentiment, arrays, statistics)."""
