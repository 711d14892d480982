"""Readers and writers: the input tables, CSV files and folders, the baseline table, the JSON
snapshot and the message folder."""
