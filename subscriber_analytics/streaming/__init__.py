"""Streaming jobs: the loads and reports kept current as files land."""
