"""Sources: input tables and CSV text."""
