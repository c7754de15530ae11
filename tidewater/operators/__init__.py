"""Reusable operators over DataFrames: scans, joins, windows, changelogs, patterns, graphs."""
