"""Keyed DataFrame operators: as-of joins, daily statistics, windows, regimes, events."""
