"""Readers for raw tables, landed message records and web server logs; sinks."""
