"""Operators: functions from a snapshot (and optional arguments) to a lazy DataFrame."""
