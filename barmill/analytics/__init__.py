"""Signals, market summaries and risk measures over the stored bars."""
