"""Relational operators of the trend workload, as DataFrame -> DataFrame functions."""
