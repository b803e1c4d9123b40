"""Sinks: catalog tables and files."""
