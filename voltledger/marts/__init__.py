"""Data marts for session facts, daily metrics, stations and the load curve, and their checks."""
