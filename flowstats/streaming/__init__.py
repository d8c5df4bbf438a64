"""Structured Streaming jobs: live line feeds into reports, tables and alerts."""
