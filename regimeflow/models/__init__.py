"""Numerical models run inside Spark tasks (one series or one model per group)."""
